"""Updates rewrite only the folders of touched customers, and per-customer tables join without a shuffle."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from lendflow import jobs
from lendflow.operators.upsert import final_state
from lendflow.plans import daily
from lendflow.plans.feeds import FEEDS, read_feed
from lendflow.plans.mart import customer_rows
from lendflow.plans.warehouse import Warehouse
from lendflow.session import new_run_dir


def files(path):
    """Every data file with its folder and time of change."""
    root = path.removeprefix("file:")
    return {(os.path.basename(at), name, os.stat(f"{at}/{name}").st_mtime_ns) for at, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def folders_changed(before, after):
    return {folder for folder, *_ in before ^ after}


def test_daily_load_leaves_other_customers_files(spark, data_root):
    """On the second day one customer's score is sent again."""
    folder, given, root = new_run_dir(spark, "feeds"), f"{data_root}/sf0.001", new_run_dir(spark, "daily")
    for f in FEEDS:
        read_feed(spark, given, f.name).write.parquet(f"{folder}/{f.name}.parquet")
    daily.daily_load(spark, folder, root, "2026-08-01")
    mart = daily.current_mart(spark, root)
    before, who = files(mart.path), mart.read().where("credit_score IS NOT NULL").orderBy("customer_id").first().customer_id
    again = read_feed(spark, given, "credit_history").where(F.col("customer_number") == who).limit(1)
    again.withColumns({"credit_score": F.lit(777), "received_at": F.lit("2026-08-02").cast("timestamp")}).write.mode("append").parquet(f"{folder}/credit_history.parquet")
    daily.daily_load(spark, folder, root, "2026-08-02")
    assert len(folders_changed(before, files(mart.path))) == 1
    assert {x.credit_score for x in mart.read().where(F.col("customer_id") == who).collect()} == {777}
    assert mart.read().count() == jobs.feature_mart(spark, given).count()


def test_customer_tables_join_without_exchange(spark, data_root):
    wh = Warehouse.open(spark, f"{data_root}/sf0.001")
    states, limit = wh.states(), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = customer_rows(states)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("SortMergeJoin") == 4 and "Exchange" not in plan


def test_final_states_follow_from_judged_rows_without_exchange(spark, data_root):
    wh = Warehouse.open(spark, f"{data_root}/sf0.001")
    for feed in FEEDS:
        plan = final_state(wh.annotated(feed.stage_table), feed.keys, feed.value_columns)._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" in plan and "Exchange" not in plan
