"""Delivery-ordered upserts into keyed tables.

A feed arrives as deliveries (all rows sharing one delivery time).  Applied
in time order to an empty table, each delivery follows the same rules:

* identical staged rows count once;
* invalid rows (NULL key, broken type, unknown parent) are skipped;
* a key with several different valid rows in one delivery keeps its state
  (a conflict);
* otherwise the row replaces the key's whole state, NULLs included.

Because every rule looks only at one delivery, the final state of a key is
simply its valid, conflict-free row from the latest delivery that had one.
So nothing needs a sequential replay: rows are dealt to tasks by their key once, and there repeats are
collapsed and conflicting versions found; keeping the latest accepted version per key is an aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def annotate_deliveries(
    staged: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    time_col: str = "received_at",
    invalid_col: str = "invalid",
    row_col: str | None = "__row",
    parent: DataFrame | None = None,
    parent_key: str = "customer_id",
) -> DataFrame:
    """Mark every distinct input row with why it is rejected, if it is.

    ``staged`` holds the key and value columns, the delivery time, an
    ``invalid`` reason (or NULL) and optionally the ``broken`` values as text and
    ``row_col``, the identity of the source row (see ``row_identity``): source
    rows that differ stay apart even where their staged values agree.
    ``parent`` (``parent_key``, ``since``) gives the time each parent key
    first existed; a row whose parent did not exist by its delivery time is
    an orphan.  ``parent_key`` is one of the keys.

    Returns one row per distinct input row with the keys, values, ``broken``, time,
    ``copies`` (input rows collapsed into it), ``is_orphan`` and ``reason``:
    the first of the input's reason, ``orphan`` and ``conflict`` that
    applies, or NULL when the row is accepted.
    """
    keys, values = list(keys), list(values)
    if "broken" not in staged.columns:
        staged = staged.withColumn("broken", F.lit(None).cast("string"))
    columns = keys + values + [time_col, invalid_col, "broken"] + ([row_col] if row_col else [])
    staged = staged.select(*columns)
    is_known = lambda names: reduce(and_, [F.col(k).isNotNull() for k in names], F.lit(True))

    # Rows with a NULL key conflict with none; kept apart, they cannot pile up in one task.
    first = [parent_key] if parent is not None else keys
    nameless = [staged.where(~is_known(first)).withColumn("is_orphan", F.lit(False))]
    rows = staged.where(is_known(first))
    if len(keys) == 1:
        # One exchange serves the join with the parent, the repeats and the conflicts.
        rows = rows.repartition(*keys)
    if parent is not None:
        rows = rows.join(parent.select(F.col(parent_key), F.col("since").alias("__since")), parent_key, "left") \
            .withColumn("is_orphan", F.col("__since").isNull() | (F.col("__since") > F.col(time_col))).drop("__since")
    else:
        rows = rows.withColumn("is_orphan", F.lit(False))
    if len(keys) > 1:
        # The parent key alone may be hot.
        nameless.append(rows.where(~is_known(keys)).repartition(*columns))
        rows = rows.where(is_known(keys)).repartition(*keys)

    refused = F.coalesce(F.col(invalid_col), F.when(F.col("is_orphan"), F.lit("orphan")))
    distinct = lambda df: df.groupBy(*columns, "is_orphan").agg(F.count(F.lit(1)).alias("copies"))
    versions = F.when(refused.isNull(), F.struct(*values))
    delivery = Window.partitionBy(*keys, time_col)
    conflict = F.min(versions).over(delivery) != F.max(versions).over(delivery)
    judged = distinct(rows).withColumn("reason", F.coalesce(refused, F.when(conflict, F.lit("conflict"))))
    out_cols = keys + values + ["broken", time_col, "copies", "is_orphan", "reason"]
    return reduce(DataFrame.unionByName, [distinct(x).withColumn("reason", refused).select(*out_cols) for x in nameless],
                  judged.select(*out_cols))


def row_identity(columns: Sequence[str]) -> Column:
    """128 bits that tell whole rows apart, so that comparing rows needs no copy of them."""
    parts = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def accepted_versions(annotated: DataFrame, keys: Sequence[str], values: Sequence[str],
                      time_col: str = "received_at", as_of=None) -> DataFrame:
    """One row per (key, delivery) whose version was applied."""
    df = annotated.where(F.col("reason").isNull())
    if as_of is not None:
        df = df.where(F.col(time_col) <= F.lit(as_of).cast("timestamp"))
    return df.select(*keys, *values, time_col).dropDuplicates([*keys, time_col])


def final_state(annotated: DataFrame, keys: Sequence[str], values: Sequence[str],
                time_col: str = "received_at", as_of=None, keep_time: bool = False) -> DataFrame:
    """The state of every key after all deliveries (up to ``as_of`` if given)."""
    keys, values = list(keys), list(values)
    df = annotated.where(F.col("reason").isNull())
    if as_of is not None:
        df = df.where(F.col(time_col) <= F.lit(as_of).cast("timestamp"))
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values, F.col(time_col).alias("__t")), F.col(time_col)).alias("__s")
    )
    cols = [F.col(k) for k in keys] + [F.col(f"__s.{v}").alias(v) for v in values]
    if keep_time:
        cols.append(F.col("__s.__t").alias(time_col))
    return latest.select(*cols)


def first_accepted(annotated: DataFrame, key: str, time_col: str = "received_at") -> DataFrame:
    """(key, since): the first delivery time at which each key had a state."""
    return (
        annotated.where(F.col("reason").isNull())
        .groupBy(key)
        .agg(F.min(time_col).alias("since"))
    )


def delivery_changes(annotated: DataFrame, keys: Sequence[str], values: Sequence[str],
                     time_col: str = "received_at") -> DataFrame:
    """Per delivery: rows received, keys inserted, keys updated, rows rejected."""
    keys, values = list(keys), list(values)
    accepted = annotated.where(F.col("reason").isNull()).select(*keys, time_col).distinct()
    firsts = accepted.groupBy(*keys).agg(F.min(time_col).alias(time_col))
    inserted = firsts.groupBy(time_col).agg(F.count(F.lit(1)).alias("inserted"))
    applied = accepted.groupBy(time_col).agg(F.count(F.lit(1)).alias("applied"))
    rejected = (
        annotated.where(F.col("reason").isNotNull())
        .select(*keys, *values, "broken", time_col).distinct()
        .groupBy(time_col).agg(F.count(F.lit(1)).alias("rejected"))
    )
    received = annotated.groupBy(time_col).agg(F.sum("copies").alias("rows_received"))
    return (
        received.join(applied, time_col, "left")
        .join(inserted, time_col, "left")
        .join(rejected, time_col, "left")
        .select(
            time_col,
            F.col("rows_received").cast("bigint"),
            F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
            (F.coalesce("applied", F.lit(0)) - F.coalesce("inserted", F.lit(0))).cast("bigint").alias("updated"),
            F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        )
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Classic keyed upsert: source rows replace matching target rows, new keys are added.

    Source keys must be non-NULL and unique (``staging.duplicate_keys`` lists keys that are not).
    """
    keys = list(keys)
    return target.join(source.select(*keys), keys, "left_anti").unionByName(source.select(*target.columns))
