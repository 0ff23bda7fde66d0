"""Entry points: each job takes a session and the folder of raw feed tables.

The folder holds one Parquet table per feed (``demographics``,
``application_metadata``, ``financial_ratios``, ``loan_details``,
``credit_history``, ``geographic_data``).  Layers are built once per folder
and stored under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.operators import encoding, ranking
from lendflow.plans import analytics, history, monitoring, staging
from lendflow.plans.cleaning import category_audit
from lendflow.plans.consistency import contradicting_financials
from lendflow.plans.feeds import RAW_COLUMNS
from lendflow.plans.mart import LABEL
from lendflow.plans.warehouse import Warehouse
from lendflow.sources.storage import path_exists

# Applications that arrived up to this moment are the baseline for drift and the training rows of the backtest.
BASELINE_UNTIL = datetime(2026, 5, 1, tzinfo=timezone.utc)


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.open(spark, data_dir)


# Cleaning -------------------------------------------------------------------
def _cleaned(spark, data_dir, feed):
    return _wh(spark, data_dir).cleaned(feed).select(*RAW_COLUMNS[feed])


def clean_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics with income in whole dollars and one of four employment types."""
    return _cleaned(spark, data_dir, "demographics")


def clean_financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Financial ratios with every amount and ratio as a finite double."""
    return _cleaned(spark, data_dir, "financial_ratios")


def clean_loan_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan details with the amount in whole dollars and one of four loan types."""
    return _cleaned(spark, data_dir, "loan_details")


def clean_credit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit history with the account age rounded to one decimal."""
    return _cleaned(spark, data_dir, "credit_history")


def category_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw employment and loan type with its match and standard value."""
    wh = _wh(spark, data_dir)
    return category_audit(wh.raw("demographics"), wh.raw("loan_details"))


# Staging --------------------------------------------------------------------
def merge_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging customer table: one row per customer after all demographics deliveries."""
    return staging.staged_table(_wh(spark, data_dir), "customer")


def merge_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging application table keyed by (customer, application) after all deliveries."""
    return staging.staged_table(_wh(spark, data_dir), "application")


def merge_financial_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging financial profile: fixed-point amounts and ratios, one row per customer."""
    return staging.staged_table(_wh(spark, data_dir), "financial_profile")


def merge_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging loan table: bucketed loan types and normalised channels, one loan per customer."""
    return staging.staged_table(_wh(spark, data_dir), "loan")


def merge_credit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging credit profile, one row per customer."""
    return staging.staged_table(_wh(spark, data_dir), "credit_profile")


def merge_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging geography: numbers read from text, one row per customer."""
    return staging.staged_table(_wh(spark, data_dir), "geography")


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw row the staging load rejects, with the first reason that applies."""
    return staging.quarantine(_wh(spark, data_dir))


def check_not_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose staging key would be NULL, per staging table and key column."""
    return staging.null_keys(_wh(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys repeated within one delivery, telling identical repeats from conflicting versions."""
    return staging.duplicate_keys(_wh(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child-feed customer keys whose rows arrived before the customer was staged."""
    return staging.orphan_keys(_wh(spark, data_dir))


def check_id_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every customer key seen anywhere, which of the six feeds carry it."""
    return staging.id_alignment(_wh(spark, data_dir))


def staging_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging table and delivery: rows received, keys inserted and updated, rows rejected."""
    return staging.change_log(_wh(spark, data_dir))


def conform_staging_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging column and reason, staged values that break the declared type."""
    return staging.type_conformance(_wh(spark, data_dir))


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw feed: raw, distinct and keyed rows against staged and rejected rows."""
    return staging.row_reconciliation(_wh(spark, data_dir))


def financial_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratios and totals of customers' financial profiles that their own components contradict."""
    return contradicting_financials(merge_financial_profile(spark, data_dir))


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six staging upserts in order, publish each table atomically, return the audit."""
    return staging.load_staging(_wh(spark, data_dir))


def delivery_cutoffs(spark: SparkSession, data_dir: str) -> tuple:
    """Two cutoffs splitting the application deliveries into thirds (for diffs and as-of views)."""
    times = _wh(spark, data_dir).raw("application_metadata").select(
        F.percentile_approx(F.col("received_at").cast("double"), [1 / 3, 2 / 3], 10_000)
    ).first()[0]
    return tuple(F.timestamp_seconds(F.lit(t)) for t in times)


def staging_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys inserted or changed between the one-third and two-thirds delivery cutoffs."""
    t1, t2 = delivery_cutoffs(spark, data_dir)
    return staging.snapshot_diff(_wh(spark, data_dir), t1, t2)


# Mart -----------------------------------------------------------------------
def feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled feature row per loan application."""
    return _wh(spark, data_dir).mart()


def feature_mart_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart as it stood at the two-thirds delivery cutoff."""
    _, t2 = delivery_cutoffs(spark, data_dir)
    return _wh(spark, data_dir).mart(as_of=t2)


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of the mart with their role and Spark SQL type."""
    return analytics.manifest(feature_mart(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, classes, positives and feature counts of the labelled mart."""
    return analytics.summary(feature_mart(spark, data_dir))


def customer_application_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications, defaults and default rate per customer, with loan type and state."""
    return analytics.customer_summary(feature_mart(spark, data_dir))


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate for every value of every text feature of the mart."""
    return analytics.segment_default_rates(feature_mart(spark, data_dir))


def univariate_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each numeric mart feature used alone as a default score."""
    return analytics.univariate_auc(feature_mart(spark, data_dir))


def approx_binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature ROC AUC from equal-frequency bins, within a small error of the exact value."""
    return analytics.binned_auc(feature_mart(spark, data_dir))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator position of every application's value of every text feature."""
    return analytics.one_hot_positions(feature_mart(spark, data_dir))


def approx_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate income quartiles and 90th percentile per employment type."""
    return analytics.income_quantiles(merge_customer(spark, data_dir))


def approx_distinct_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact applications and estimated distinct customers per state."""
    return analytics.customers_by_state(feature_mart(spark, data_dir))


# History and monitoring --------------------------------------------------------
def customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past state of each customer's profile with its period of validity."""
    return history.profile_history(_wh(spark, data_dir).verdicts())


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart's features as they were known when each application arrived, with the latest label."""
    wh = _wh(spark, data_dir)
    return wh._stored("mart/features_on_arrival", lambda: history.features_on_arrival(wh.verdicts()))


def application_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each application with the number of other applications its customer sent in the week and month before."""
    return monitoring.application_velocity(_wh(spark, data_dir).raw("application_metadata"))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature has shifted between earlier and later applications."""
    return monitoring.feature_drift(point_in_time_features(spark, data_dir), BASELINE_UNTIL)


def ordered_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text feature as the default rate of its value among earlier applications."""
    mart = feature_mart(spark, data_dir)
    sent = _wh(spark, data_dir).raw("application_metadata").groupBy(F.col("customer_ref").alias("customer_id"), "application_id").agg(
        F.min("submitted_at").alias("at"))
    stacked = analytics.stack_columns(mart.join(sent, ["customer_id", "application_id"]), analytics.categorical_features(mart), "string",
                                      ("customer_id", "application_id", "at", LABEL))
    return encoding.ordered_target_encoding(stacked, ["customer_id", "application_id"], LABEL)


def _labelled(spark, data_dir):
    return feature_mart(spark, data_dir).where(F.col(LABEL).isNotNull())


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled folds per class, seed 42."""
    mart = _labelled(spark, data_dir).select("customer_id", "application_id", LABEL)
    return ranking.stratified_folds(mart, LABEL, ["customer_id", "application_id"], k=5, seed=42)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 20% test set per class, seed 42."""
    mart = _labelled(spark, data_dir).select("customer_id", "application_id", LABEL)
    return ranking.stratified_split(mart, LABEL, ["customer_id", "application_id"], 0.2, seed=42)


# Models ---------------------------------------------------------------------
def _model_dir(spark, data_dir) -> str:
    return f"{_wh(spark, data_dir).root}/models/default"


def _training_data(spark, data_dir):
    from lendflow.plans import model as M

    return M.prepare(_labelled(spark, data_dir))


def _held_out_scores(spark, data_dir):
    """The probability of default of each labelled application by a model that never saw it."""
    from lendflow.plans import model as M

    def build():
        data, numeric, categorical, _ = _training_data(spark, data_dir)
        return M.held_out_scores(data, numeric, categorical, stratified_folds(spark, data_dir))

    return _wh(spark, data_dir)._stored("models/held_out_scores", build)


def stratified_cv_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stratified cross-validation of the boosted-tree default model."""
    from lendflow.plans import model as M

    return M.fold_aucs(_held_out_scores(spark, data_dir))


def cv_auc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of the cross-validated fold AUCs."""
    from lendflow.operators.metrics import cv_summary

    return cv_summary(stratified_cv_auc(spark, data_dir))


def risk_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well held-out default probabilities separate and calibrate risk, in ten bands of applications."""
    return monitoring.risk_bands(_held_out_scores(spark, data_dir))


def train_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all labelled mart rows, save model and manifest, report in-sample probabilities.

    ``default`` is the true label.  Results are also written as CSV.
    """
    from lendflow.plans import model as M

    wh, path = _wh(spark, data_dir), _model_dir(spark, data_dir)

    def build():
        data, numeric, categorical, label = _training_data(spark, data_dir)
        if not path_exists(spark, f"{path}/manifest/_SUCCESS"):
            model, = M.fit_boosted_trees(data, numeric, categorical)
            M.save_model(spark, model, path, feature_mart(spark, data_dir).schema)
        else:
            model, _ = M.load_model(spark, path)
        return M.probability(model, data).select(
            "customer_id", "application_id", "prob", F.col(label).cast("int").alias("default"))

    return _with_csv(wh._stored("models/training_results", build), f"{path}/results_csv")


def _with_csv(results: DataFrame, folder: str) -> DataFrame:
    """The results, written as CSV too unless that was done before."""
    if not path_exists(results.sparkSession, f"{folder}/_SUCCESS"):
        results.write.mode("overwrite").option("header", True).csv(folder)
    return results


def model_save_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved model and score every mart row beside the probability saved at training."""
    from lendflow.plans import model as M

    saved = train_default_model(spark, data_dir).select("customer_id", "application_id",
                                                        F.col("prob").alias("prob_saved"))
    model, manifest = M.load_model(spark, _model_dir(spark, data_dir))
    loaded = M.score(model, manifest, _labelled(spark, data_dir)).select(
        "customer_id", "application_id", F.col("prob").alias("prob_loaded"))
    return saved.join(loaded, ["customer_id", "application_id"], "full")


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the mart's applications with the saved model; ``default`` is the prediction at 0.5."""
    from lendflow.plans import model as M

    train_default_model(spark, data_dir)
    path = _model_dir(spark, data_dir)
    model, manifest = M.load_model(spark, path)
    scored = _wh(spark, data_dir)._stored(
        "models/scores", lambda: M.score(model, manifest, feature_mart(spark, data_dir)))
    return _with_csv(scored, f"{path}/scores_csv")


def confusion_matrix_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample counts of (true, predicted at 0.5) default labels, all four pairs."""
    results = train_default_model(spark, data_dir)
    counts = results.groupBy(F.col("default").alias("actual"),
                             (F.col("prob") >= 0.5).cast("int").alias("predicted")).count()
    pairs = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    return pairs.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("rows"))


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ROC AUC on later applications of a default model trained on earlier ones."""
    from lendflow.plans import model as M

    return _wh(spark, data_dir)._stored(
        "models/backtest", lambda: M.backtest(point_in_time_features(spark, data_dir), BASELINE_UNTIL))


def logistic_baseline_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on a stratified 80/20 split with one-hot categories; test ROC AUC."""
    from lendflow.operators.metrics import roc_auc
    from lendflow.plans import model as M

    data, numeric, categorical, label = _training_data(spark, data_dir)
    split = stratified_split(spark, data_dir).select("customer_id", "application_id", "is_test")
    keyed = data.join(split, ["customer_id", "application_id"]).persist()
    train, test = keyed.where(~F.col("is_test")), keyed.where(F.col("is_test"))
    model = M.fit_logistic(train, numeric, categorical)
    auc = roc_auc(M.probability(model, test).withColumn("__all", F.lit(1)), ["__all"], "prob", label)
    train_rows = train.count()
    keyed.unpersist()
    return auc.select(
        F.lit(train_rows).cast("bigint").alias("train_rows"), F.col("rows").alias("test_rows"),
        F.col("positives").alias("test_positives"), "auc")


# Layers, sinks and profiles -------------------------------------------------------
def _layer_inputs(spark, data_dir):
    from lendflow.plans.feeds import FEEDS

    wh = _wh(spark, data_dir)
    landing = {f.landing_table: wh.cleaned(f.name).select(*RAW_COLUMNS[f.name]) for f in FEEDS}
    staging_schemas = {f.stage_table: staging.staged_table(wh, f.stage_table).schema for f in FEEDS}
    return wh, landing, staging_schemas


def create_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the landing, stg and mart schemas and tables if absent; one row per column."""
    from lendflow.plans import layers

    wh, landing, staging_schemas = _layer_inputs(spark, data_dir)
    return layers.create_layers(spark, f"{wh.root}/catalog", {t: df.schema for t, df in landing.items()},
                                staging_schemas, layers.mart_schema(feature_mart(spark, data_dir)))


def load_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the six landing tables; row count per table after the load."""
    from lendflow.plans import layers

    wh, landing, _ = _layer_inputs(spark, data_dir)
    return layers.load_landing(spark, f"{wh.root}/catalog", landing)


def write_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned demographics as headed CSV into a fresh folder and read it back."""
    from lendflow.session import new_run_dir
    from lendflow.sources import files

    cleaned = clean_demographics(spark, data_dir)
    out = f"{new_run_dir(spark, 'demographics_csv')}/csv"
    files.write_csv(cleaned, out)
    # A rerun of the sink replaces its own output folder.
    files.write_csv(cleaned, out, mode="overwrite")
    return files.read_csv(spark, out, cleaned.schema)


def export_mart_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature mart as headed CSV files and read them back with the mart's types."""
    from lendflow.session import new_run_dir
    from lendflow.sources import files

    mart = feature_mart(spark, data_dir)
    out = f"{new_run_dir(spark, 'mart_csv')}/csv"
    files.write_csv(mart, out)
    return files.read_csv(spark, out, mart.schema)


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values and longest text of every column of the six raw feeds."""
    from lendflow.plans.feeds import FEEDS
    from lendflow.plans.profiling import column_profile

    wh = _wh(spark, data_dir)
    return column_profile({f.name: wh.raw(f.name) for f in FEEDS})


def delivery_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, applications, late rows and largest lag per application delivery."""
    from lendflow.plans.profiling import delivery_lateness

    return delivery_lateness(_wh(spark, data_dir).raw("application_metadata"))


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart stored at the one-third delivery cutoff, brought forward to the two-thirds cutoff.

    Equals the mart rebuilt from scratch at the later cutoff, while only
    customers touched in between are recomputed and their folders rewritten.
    """
    from lendflow.plans.warehouse import refresh_mart
    from lendflow.session import new_run_dir
    from lendflow.sources.keyed import KeyedTable

    wh = _wh(spark, data_dir)
    t1, t2 = delivery_cutoffs(spark, data_dir)
    stored, first = KeyedTable(spark, new_run_dir(spark, "refreshed_mart")), wh.mart(as_of=t1)
    stored.replace(first, first)
    refresh_mart(wh, stored, t1, t2)
    return stored.read()


def daily_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily loads to the two-thirds cutoff day, rerun once (a restart), then to the last delivery day.

    Returns what each run applied; the rerun applies the same deliveries again
    into the same folders, and the last run reads only the remaining ones.
    """
    from lendflow.plans.daily import daily_load
    from lendflow.plans.feeds import FEEDS
    from lendflow.session import new_run_dir

    wh = _wh(spark, data_dir)
    root = new_run_dir(spark, "daily_load")
    _, t2 = delivery_cutoffs(spark, data_dir)
    cutoff_day = spark.range(1).select(F.date_format(t2, "yyyy-MM-dd")).first()[0]
    last_day = max(wh.raw(f.name).agg(F.max("received_at")).first()[0] for f in FEEDS).strftime("%Y-%m-%d")
    out = None
    for i, day in enumerate([cutoff_day, cutoff_day, last_day]):
        run = daily_load(spark, data_dir, root, day).withColumn("run", F.lit(i + 1)).checkpoint(eager=True)
        out = run if out is None else out.unionByName(run)
    return out


def cleaning_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows set aside while cleaning because an amount did not parse, with the failed columns."""
    from lendflow.plans.feeds import FEEDS_BY_NAME

    wh = _wh(spark, data_dir)
    out = None
    for feed in ("demographics", "financial_ratios", "loan_details", "credit_history"):
        key = FEEDS_BY_NAME[feed].raw_key
        q = wh.clean_quarantine(feed).select(F.lit(feed).alias("feed"), F.col(key).alias("customer_id"),
                                             "received_at", "failed_columns")
        out = q if out is None else out.unionByName(q)
    return out
