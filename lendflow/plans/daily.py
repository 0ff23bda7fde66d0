"""Daily load: take every new delivery up to a day through cleaning, landing, staging and mart.

Each run keeps its work in folders named for its day, and reads of the raw
feeds only what came in after the last delivery that earlier days took:

1. new raw rows are cleaned and appended to the landing tables;
2. they are staged, judged and appended to the staging logs, children against
   all customers logged so far;
3. customers with log rows since the last finished mart are rebuilt in it;
   folders of the mart without such customers stay as they are.

Rerunning a day writes the same rows again, so a run stopped at any point can
be started again, or left to the next day's run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.operators.upsert import annotate_deliveries, first_accepted
from lendflow.plans.cleaning import CLEANERS
from lendflow.plans.feeds import CUSTOMER, FEEDS, read_feed, stage
from lendflow.plans.mart import rebuilt
from lendflow.session import work_root
from lendflow.sources.keyed import KeyedTable
from lendflow.sources.storage import path_exists


def _days(spark: SparkSession, path: str, condition) -> DataFrame | None:
    """The rows of a table's days that meet the condition; None if no day was written yet."""
    return spark.read.parquet(path).where(condition) if path_exists(spark, path) else None


def current_mart(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/mart")


def daily_load(spark: SparkSession, data_dir: str, root: str, day: str) -> DataFrame:
    """Apply the new deliveries received before the end of ``day`` (YYYY-MM-DD); return what this run applied.

    Delivery times only grow, so one time per feed tells what is new.
    """
    upto, today = F.col("upto"), F.lit(day).cast("date")
    work_root(spark)
    applied = _days(spark, f"{root}/applied", upto < today)
    taken = {} if applied is None else dict(applied.groupBy("feed").agg(F.max("received_at")).collect())
    for f in FEEDS:
        new = read_feed(spark, data_dir, f.name).where(F.col("received_at") < F.date_add(today, 1).cast("timestamp"))
        if taken.get(f.name):
            new = new.where(F.col("received_at") > F.lit(taken[f.name]))
        landing, log = f"{root}/landing/{f.landing_table}/upto={day}", f"{root}/log/{f.stage_table}"
        (CLEANERS[f.name](new).drop("failed_columns") if f.cleaned else new).write.mode("overwrite").parquet(landing)
        parent = first_accepted(_days(spark, f"{root}/log/customer", upto <= today), "customer_id") if f.parent else None
        verdicts = annotate_deliveries(stage(f, spark.read.parquet(landing)), f.keys, f.value_columns, row_col=None, parent=parent)
        verdicts.write.mode("overwrite").parquet(f"{log}/upto={day}")
        spark.read.parquet(f"{log}/upto={day}").groupBy("received_at").agg(F.sum("copies").alias("rows")).select(
            F.lit(f.name).alias("feed"), "received_at", "rows").write.mode("overwrite").parquet(f"{root}/applied/upto={day}/of={f.name}")

    marts = _days(spark, f"{root}/marts", upto < today)
    last = marts.agg(F.max("upto")).first()[0] if marts is not None else None
    logs = {f.stage_table: _days(spark, f"{root}/log/{f.stage_table}", upto <= today) for f in FEEDS}
    touched = None
    for log in logs.values():
        rows = (log if last is None else log.where(upto > F.lit(last))).select("customer_id")
        touched = rows if touched is None else touched.unionByName(rows)
    mart, touched = current_mart(spark, root), touched.distinct().checkpoint()
    mart.replace(touched, rebuilt(touched, logs))
    # Written last: a day without this entry has no finished mart.
    mart_rows = mart.read().count()
    spark.createDataFrame([(mart_rows,)], "mart_rows bigint").write.mode("overwrite").parquet(f"{root}/marts/upto={day}")

    feeds = spark.createDataFrame([(f.name,) for f in FEEDS], "feed string")
    run = spark.read.parquet(f"{root}/applied/upto={day}").groupBy("feed").agg(
        F.count("received_at").alias("deliveries_applied"), F.sum("rows").alias("rows_applied"))
    return feeds.join(run, "feed", "left").select(
        F.lit(day).alias("day"), "feed", F.coalesce("deliveries_applied", F.lit(0)).alias("deliveries_applied"),
        F.coalesce("rows_applied", F.lit(0)).alias("rows_applied"), F.lit(mart_rows).cast("bigint").alias("mart_rows"))
