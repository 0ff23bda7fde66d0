"""Laws for queries whose exact rows are left open: approximations, folds, splits, one-hot positions."""

from pyspark.sql import functions as F

from lendflow import jobs


def test_binned_auc_within_tolerance(spark, sf001):
    exact = {r.feature: r for r in jobs.univariate_feature_auc(spark, sf001).collect()}
    for r in jobs.approx_binned_auc(spark, sf001).collect():
        e = exact[r.feature]
        assert (r.rows, r.positives) == (e.rows, e.positives)
        assert (r.auc is None) == (e.auc is None)
        if r.auc is not None:
            assert abs(r.auc - e.auc) <= 0.005, r.feature


def test_income_quantiles_are_group_values_within_rank_error(spark, sf001):
    customers = jobs.merge_customer(spark, sf001).where(F.col("annual_income_amt").isNotNull())
    groups = {}
    for r in customers.select("employment_type", F.col("annual_income_amt").cast("double").alias("v")).collect():
        groups.setdefault(r.employment_type, []).append(r.v)
    for r in jobs.approx_income_quantiles(spark, sf001).collect():
        vals = sorted(groups[r.employment_type])
        n = len(vals)
        assert r.customers == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert v in vals
            below, at_or_below = sum(x < v for x in vals), sum(x <= v for x in vals)
            assert any(abs(rank - q * n) <= 0.01 * n for rank in range(below + 1, at_or_below + 1))


def test_distinct_customers_within_five_percent(spark, sf001):
    mart = jobs.feature_mart(spark, sf001)
    exact = {r.state: (r.a, r.c) for r in mart.groupBy("state").agg(
        F.count(F.lit(1)).alias("a"), F.count_distinct("customer_id").alias("c")).collect()}
    for r in jobs.approx_distinct_customers_by_state(spark, sf001).collect():
        a, c = exact[r.state]
        assert r.applications == a
        assert abs(r.approx_customers - c) <= -(-5 * c // 100)


def test_folds_and_split_keep_class_balance(spark, sf001):
    folds = jobs.stratified_folds(spark, sf001)
    sizes = {}
    for r in folds.groupBy("target_default_flag", "fold").count().collect():
        sizes.setdefault(r.target_default_flag, []).append(r["count"])
    assert all(len(v) == 5 and max(v) - min(v) <= 1 for v in sizes.values())
    split = jobs.stratified_split(spark, sf001)
    for r in split.groupBy("target_default_flag").agg(F.count(F.lit(1)).alias("n"),
                                                      F.count_if("is_test").alias("t")).collect():
        assert r.t == int(r.n * 0.2 + 0.5)


def test_one_hot_positions_are_consistent(spark, sf001):
    oh = jobs.one_hot_encode(spark, sf001)
    mart_rows = jobs.feature_mart(spark, sf001).count()
    assert oh.count() == mart_rows * 11
    per_cat = oh.where(F.col("category").isNotNull()).groupBy("feature", "category").agg(
        F.count_distinct("position").alias("p"), F.max("position").alias("pos"), F.max("width").alias("w"))
    assert per_cat.where("p <> 1 OR pos >= w OR pos < 0").count() == 0
    dup = per_cat.groupBy("feature", "pos").count().where("count > 1").count()
    assert dup == 0
    assert oh.where(F.col("category").isNull() & F.col("position").isNotNull()).count() == 0


def test_cleaning_quarantine_lists_unparsed_amounts(spark, sf001):
    from lendflow.functions import cleaning as C
    from lendflow.plans.feeds import read_feed

    got = {r.feed: r["count"] for r in jobs.cleaning_quarantine(spark, sf001).groupBy("feed").count().collect()}
    demo = read_feed(spark, sf001, "demographics")
    assert got.get("demographics", 0) == demo.where(C.whole_dollars_unparsed("annual_income")).count()
    loans = read_feed(spark, sf001, "loan_details")
    assert got.get("loan_details", 0) == loans.where(C.whole_dollars_unparsed("loan_amount")).count()
    assert "credit_history" not in got


def test_change_log_and_load_audit_agree_with_staged_tables(spark, sf001):
    from lendflow.plans.feeds import FEEDS

    inserted = {r.target: r.n for r in jobs.staging_change_log(spark, sf001).groupBy("target").agg(
        F.sum("inserted").alias("n")).collect()}
    audit = {r.target: r for r in jobs.load_staging(spark, sf001).collect()}
    assert [audit[f.stage_table].step for f in FEEDS] == [1, 2, 3, 4, 5, 6]
    for f in FEEDS:
        staged = getattr(jobs, f"merge_{f.stage_table}")(spark, sf001).count()
        assert inserted[f.stage_table] == staged == audit[f.stage_table].rows_inserted
        assert spark.table(f"stg.{f.stage_table}").count() == staged


def test_layers_rerun_and_landing_counts(spark, sf001):
    from lendflow.plans.feeds import FEEDS

    first = sorted(jobs.create_layers(spark, sf001).collect())
    assert first == sorted(jobs.create_layers(spark, sf001).collect()) and len(first) == 206
    counts = {r.table_name: r.rows for r in jobs.load_landing(spark, sf001).collect()}
    for f in FEEDS:
        assert counts[f.landing_table] == jobs._wh(spark, sf001).raw(f.name).count()


def test_snapshot_diff_counts_new_keys(spark, sf001):
    from lendflow.plans.feeds import FEEDS

    wh = jobs._wh(spark, sf001)
    t1, t2 = jobs.delivery_cutoffs(spark, sf001)
    diff = jobs.staging_snapshot_diff(spark, sf001)
    got = {(r.table_name, r.change): r["count"] for r in diff.groupBy("table_name", "change").count().collect()}
    for f in FEEDS:
        grown = wh.state(f.stage_table, as_of=t2).count() - wh.state(f.stage_table, as_of=t1).count()
        assert got.get((f.stage_table, "inserted"), 0) == grown
    assert diff.where((F.col("change") == "updated") & (F.size("changed_columns") == 0)).count() == 0


def test_feature_manifest_roles(spark, sf001):
    rows = jobs.feature_manifest(spark, sf001).collect()
    roles = [r.role for r in rows]
    assert len(rows) == 60 and roles.count("categorical") == 11 and roles.count("numeric") == 49
    assert {r.source_type for r in rows if r.role == "categorical"} == {"string"}
