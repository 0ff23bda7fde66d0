"""Let only complete deliveries into landing.

Sources announce how many rows each daily file holds.  A delivery whose rows do not match its
announcement was cut off or sent twice; none of its rows are loaded, and all of them are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.plans.cleaning import CLEANERS
from lendflow.plans.feeds import FEEDS_BY_NAME, RAW_COLUMNS
from lendflow.session import work_root
from lendflow.sources.storage import publish_table


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _rows_per_delivery(tables: dict[str, DataFrame], name: str) -> DataFrame:
    return _union([df.groupBy(F.lit(feed).alias("table_name"), "received_at").agg(F.count(F.lit(1)).alias(name))
                   for feed, df in tables.items()])


def judge_deliveries(delivered: dict[str, DataFrame], announced: DataFrame) -> DataFrame:
    """One row per delivery that arrived or was announced (table_name, received_at, announced_rows), with its status.

    The status is ``not_received``, ``unannounced``, ``wrong_count`` or ``accepted``.  A delivery announced
    with several counts has the largest of them and is never accepted.
    """
    promised = announced.groupBy("table_name", "received_at").agg(
        F.max("announced_rows").alias("announced_rows"), F.min("announced_rows").alias("least"))
    both = promised.join(_rows_per_delivery(delivered, "received_rows"), ["table_name", "received_at"], "full")
    status = (F.when(F.col("received_rows").isNull(), "not_received").when(F.col("announced_rows").isNull(), "unannounced")
              .when((F.col("received_rows") != F.col("announced_rows")) | (F.col("least") != F.col("announced_rows")), "wrong_count")
              .otherwise("accepted"))
    return both.select("table_name", "received_at", "announced_rows",
                       F.coalesce("received_rows", F.lit(0)).cast("bigint").alias("received_rows"), status.alias("status"))


def admit_deliveries(delivered: dict[str, DataFrame], announced: DataFrame, root: str, schema: str = "landing",
                     quarantine: str = "quarantine") -> DataFrame:
    """Load accepted deliveries, cleaned, into ``schema`` and set the raw rows of all others aside in ``quarantine``.

    ``delivered`` holds the raw rows of each feed.  Every table is replaced at once, by a new version
    under ``root``.  Returns the judged deliveries with ``landed_rows``, counted in the loaded tables.
    """
    spark = announced.sparkSession
    work_root(spark)
    # A row per daily file; stored, since each feed is split by it twice.
    judged = judge_deliveries(delivered, announced).checkpoint()
    for name in (schema, quarantine):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    landed = {}
    for feed, rows in delivered.items():
        accepted = judged.where((F.col("table_name") == feed) & (F.col("status") == "accepted")).select("received_at")
        whole = rows.join(accepted, "received_at", "left_semi")
        cleaned = CLEANERS[feed](whole) if feed in CLEANERS else whole
        table = f"{schema}.{FEEDS_BY_NAME[feed].landing_table}"
        publish_table(cleaned.select(*RAW_COLUMNS[feed]), table, root)
        publish_table(rows.join(accepted, "received_at", "left_anti").select(*RAW_COLUMNS[feed]), f"{quarantine}.{feed}", root)
        landed[feed] = spark.table(table)
    return judged.join(_rows_per_delivery(landed, "landed_rows"), ["table_name", "received_at"], "left").select(
        *judged.columns, F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"))
