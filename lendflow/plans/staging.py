"""Staging-layer jobs and their audits.

All of them read the warehouse's per-row staging verdicts, so a feed is
cleaned, staged and checked once however many reports look at it.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.cleaning import present_names
from lendflow.operators.upsert import delivery_changes
from lendflow.plans.feeds import FEEDS, FEEDS_BY_TABLE, type_breaks
from lendflow.plans.warehouse import Warehouse
from lendflow.sources.storage import publish_table


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _application_id(feed) -> "F.Column":
    return F.col("application_id") if "application_id" in feed.keys else F.lit(None).cast("bigint")


def staged_table(wh: Warehouse, table: str) -> DataFrame:
    """A staging table's final state, keys first, in declared column order."""
    return wh.state(table).select(*FEEDS_BY_TABLE[table].staged_names)


def quarantine(wh: Warehouse) -> DataFrame:
    """Every distinct raw row the staging load rejects, with the first reason that applies."""
    return _union([
        wh.annotated(f.stage_table).where(F.col("reason").isNotNull()).select(
            F.lit(f.stage_table).alias("table_name"),
            F.col("customer_id"),
            _application_id(f).alias("application_id"),
            F.col("received_at"),
            F.col("reason"),
        )
        for f in FEEDS
    ])


def null_keys(wh: Warehouse) -> DataFrame:
    """Raw rows whose staging key would be NULL, per staging table and key column."""
    frames = []
    for f in FEEDS:
        raw = wh.raw(f.name)
        aggs = [F.count_if(F.col(src).isNull()).alias(k) for k, src in zip(f.keys, f.raw_key_columns)]
        counts = raw.agg(*aggs)
        stacked = F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).alias("null_rows")) for k in f.keys])
        frames.append(
            counts.select(F.explode(stacked).alias("s")).select(
                F.lit(f.stage_table).alias("table_name"), "s.key_column",
                F.col("s.null_rows").cast("bigint").alias("null_rows")
            )
        )
    return _union(frames)


def duplicate_keys(wh: Warehouse) -> DataFrame:
    """Keys that occur in two or more raw rows of one delivery, with their distinct versions."""
    frames = []
    for f in FEEDS:
        keyed = wh.annotated(f.stage_table)
        for k in f.keys:
            keyed = keyed.where(F.col(k).isNotNull())
        frames.append(
            keyed.groupBy(*f.keys, "received_at")
            .agg(F.sum("copies").alias("copies"), F.count_distinct(F.struct(*f.value_columns, "broken")).alias("versions"))
            .where(F.col("copies") >= 2)
            .select(
                F.lit(f.stage_table).alias("table_name"),
                "customer_id",
                _application_id(f).alias("application_id"),
                "received_at",
                F.col("copies").cast("bigint"),
                F.col("versions").cast("bigint"),
            )
        )
    return _union(frames)


def orphan_keys(wh: Warehouse) -> DataFrame:
    """Child-feed customer keys with rows that arrived before the customer existed."""
    present = wh.state("customer").select("customer_id", F.lit(True).alias("ever_present"))
    frames = []
    for f in FEEDS:
        if not f.parent:
            continue
        orphans = (
            wh.annotated(f.stage_table).where(F.col("is_orphan"))
            .groupBy("customer_id").agg(F.sum("copies").alias("orphan_rows"))
        )
        frames.append(
            orphans.join(present, "customer_id", "left").select(
                F.lit(f.stage_table).alias("table_name"),
                "customer_id",
                F.col("orphan_rows").cast("bigint"),
                F.coalesce("ever_present", F.lit(False)).alias("ever_present"),
            )
        )
    return _union(frames)


def id_alignment(wh: Warehouse) -> DataFrame:
    """For every customer key seen anywhere, which feeds carry it."""
    flags = [f"in_{f.name}" for f in FEEDS]
    frames = []
    for f in FEEDS:
        keys = wh.raw(f.name).select(F.col(f.raw_key).alias("customer_id")).where(F.col("customer_id").isNotNull())
        frames.append(keys.select("customer_id", *[F.lit(fl == f"in_{f.name}").alias(fl) for fl in flags]))
    merged = _union(frames).groupBy("customer_id").agg(*[F.max(fl).alias(fl) for fl in flags])
    present = sum(F.col(fl).cast("int") for fl in flags)
    return merged.select("customer_id", *flags, present.cast("int").alias("feeds_present"))


def change_log(wh: Warehouse) -> DataFrame:
    """Per staging table and delivery: rows received, keys inserted and updated, rows rejected."""
    return _union([
        delivery_changes(wh.annotated(f.stage_table), f.keys, f.value_columns)
        .select(F.lit(f.stage_table).alias("target"), "*")
        for f in FEEDS
    ])


def type_conformance(wh: Warehouse) -> DataFrame:
    """Per staging column and reason, the rows whose value breaks the declared type."""
    return _union([
        type_breaks(f, wh.cleaned(f.name)).groupBy("column_name", "reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit(f.stage_table).alias("table_name"), "column_name", "reason", "rows")
        for f in FEEDS
    ])


def rejected_rows(wh: Warehouse, table: str) -> DataFrame:
    """Distinct staged rows of a table that were skipped, as (table_name, rejected_rows)."""
    f = FEEDS_BY_TABLE[table]
    return (
        wh.annotated(table).where(F.col("reason").isNotNull())
        .select(*f.keys, *f.value_columns, "broken", "received_at").distinct()
        .groupBy(F.lit(f.stage_table).alias("target")).agg(F.count(F.lit(1)).alias("rejected_rows"))
    )


def row_reconciliation(wh: Warehouse) -> DataFrame:
    """Per raw feed: raw, distinct and keyed rows against staged and rejected rows."""
    frames = []
    for f in FEEDS:
        raw = wh.raw(f.name)
        keyed = raw
        for k in f.raw_key_columns:
            keyed = keyed.where(F.col(k).isNotNull())
        tag = F.lit(f.name).alias("table_name")
        # Ungrouped counts, so that an empty feed has its row too.
        count = lambda df, name: df.agg(F.count(F.lit(1)).alias(name)).select(tag, name)
        counts = count(raw, "raw_rows")
        distinct_rows = count(raw.distinct(), "distinct_rows")
        distinct_keys = count(keyed.select(*f.raw_key_columns).distinct(), "distinct_keys")
        staged = count(wh.state(f.stage_table), "staged_rows")
        rejected = rejected_rows(wh, f.stage_table).select(tag, "rejected_rows")
        frames.append(
            counts.join(distinct_rows, "table_name", "left").join(distinct_keys, "table_name", "left")
            .join(staged, "table_name", "left").join(rejected, "table_name", "left")
            .select("table_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                    ("raw_rows", "distinct_rows", "distinct_keys", "staged_rows", "rejected_rows")])
        )
    return _union(frames)


def load_staging(wh: Warehouse, schema: str = "stg", audit_table: str | None = "stg.load_audit") -> DataFrame:
    """Run the six staging upserts in order, publishing each table atomically.

    Each step computes its table's state, writes it to a new version folder
    and repoints the catalog table ``<schema>.<table>``; a failure stops the
    run before later tables change.  Returns the load audit (also appended
    to ``audit_table``).
    """
    spark = wh.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    root = f"{wh.root}/published"
    rows = []
    for step, f in enumerate(FEEDS, start=1):
        started = time.monotonic()
        state = staged_table(wh, f.stage_table)
        publish_table(state, f"{schema}.{f.stage_table}", root)
        changes = delivery_changes(wh.annotated(f.stage_table), f.keys, f.value_columns)
        inserted, applied, rejected = changes.agg(
            F.sum("inserted"), F.sum(F.col("inserted") + F.col("updated")), F.sum("rejected")
        ).first()
        elapsed = int((time.monotonic() - started) * 1000)
        rows.append((step, f.landing_table, f.stage_table, int(inserted or 0), int((applied or 0) - (inserted or 0)),
                     int(rejected or 0), elapsed))
    audit = spark.createDataFrame(
        rows,
        "step int, source string, target string, rows_inserted bigint, rows_updated bigint, "
        "rows_rejected bigint, elapsed_ms bigint",
    )
    if audit_table:
        audit.withColumn("loaded_at", F.current_timestamp()).write.mode("append").format("parquet") \
            .option("path", f"{root}/{audit_table.replace('.', '/')}").saveAsTable(audit_table)
    return audit


def snapshot_diff(wh: Warehouse, t1, t2) -> DataFrame:
    """Staged keys inserted or changed between two cutoffs, with the changed columns."""
    frames = []
    for f in FEEDS:
        old = wh.state(f.stage_table, as_of=t1)
        new = wh.state(f.stage_table, as_of=t2)
        o = old.select(*f.keys, F.struct(*f.value_columns).alias("o"))
        n = new.select(*f.keys, F.struct(*f.value_columns).alias("n"))
        j = n.join(o, list(f.keys), "left")
        changed = present_names({v: ~F.col(f"n.{v}").eqNullSafe(F.col(f"o.{v}")) for v in sorted(f.value_columns)})
        frames.append(
            j.select(
                F.lit(f.stage_table).alias("table_name"),
                "customer_id",
                _application_id(f).alias("application_id"),
                F.when(F.col("o").isNull(), F.lit("inserted")).otherwise(F.lit("updated")).alias("change"),
                F.when(F.col("o").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
            ).where((F.col("change") == "inserted") | (F.size("changed_columns") > 0))
        )
    return _union(frames)
