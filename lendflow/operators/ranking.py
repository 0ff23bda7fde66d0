"""Running totals and ranks without single-task windows.

A window partitioned only by a low-cardinality column (a binary label, a
feature name) puts every row of that value in one task.  Here rows are first
range-partitioned on (group, order), so each range is a bounded slice; a
window inside each (group, range) gives local running totals, and a small
table of per-range totals gives every range its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendflow.session import work_root


def running_totals(df: DataFrame, groups: Sequence[str], order: Sequence[str], values: Sequence[str],
                   ranges: int | None = None, latest: Sequence[str] = ()) -> DataFrame:
    """Add ``<value>_before``: the sum of ``value`` over earlier rows of the same group.

    For columns in ``latest`` it is their maximum over earlier rows instead, NULL if there is none.

    ``order`` must order rows of a group totally (ties would make "earlier"
    ambiguous).  ``ranges`` is the number of range slices (defaults to the
    shuffle partition count).
    """
    spark = df.sparkSession
    groups, order, values = list(groups), list(order), list(values)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work_root(spark)
    # The range assignment is stored so every later use sees the same slices.
    sliced = df.repartitionByRange(n, *groups, *order).withColumn("__range", F.spark_partition_id()) \
        .checkpoint(eager=True)
    local = Window.partitionBy(*groups, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = sliced.withColumns({f"__{v}_local": F.coalesce(F.sum(v).over(local), F.lit(0)) for v in values}
                                    | {f"__{v}_local": F.max(v).over(local) for v in latest})
    totals = sliced.groupBy(*groups, "__range").agg(*[F.sum(v).alias(f"__{v}_range") for v in values],
                                                    *[F.max(v).alias(f"__{v}_range") for v in latest])
    earlier = Window.partitionBy(*groups).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "__range",
        *[F.coalesce(F.sum(f"__{v}_range").over(earlier), F.lit(0)).alias(f"__{v}_offset") for v in values],
        *[F.max(f"__{v}_range").over(earlier).alias(f"__{v}_offset") for v in latest],
    )
    out = with_local.join(offsets, groups + ["__range"], "left")
    return out.select(
        *df.columns,
        *[(F.col(f"__{v}_local") + F.col(f"__{v}_offset")).alias(f"{v}_before") for v in values],
        *[F.greatest(f"__{v}_local", f"__{v}_offset").alias(f"{v}_before") for v in latest],
    )


def shuffled_rank(df: DataFrame, groups: Sequence[str], keys: Sequence[str], seed: int) -> DataFrame:
    """Add ``rank`` (1..n within each group) in a pseudo-random order fixed by ``seed`` and the keys.

    The order depends only on the keys' values, never on row order or
    partitioning, so reruns give the same ranks.
    """
    keys = list(keys)
    ordered = df.withColumn("__h", F.xxhash64(F.lit(seed), *keys)).withColumn("__one", F.lit(1))
    ranked = running_totals(ordered, groups, ["__h", *keys], ["__one"])
    return ranked.withColumn("rank", F.col("__one_before") + 1).drop("__h", "__one", "__one_before")


def stratified_folds(df: DataFrame, label: str, keys: Sequence[str], k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 1..k; within each class fold sizes differ by at most one."""
    ranked = shuffled_rank(df, [label], keys, seed)
    return ranked.withColumn("fold", ((F.col("rank") - 1) % k + 1).cast("int")).drop("rank")


def stratified_split(df: DataFrame, label: str, keys: Sequence[str], test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``is_test``: exactly round(test_fraction * n) rows per class (halves round up)."""
    ranked = shuffled_rank(df, [label], keys, seed)
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    # Rounding half up on exact decimals, not binary doubles.
    quota = F.floor(F.col("__n").cast("decimal(20,0)") * F.lit(str(test_fraction)).cast("decimal(20,10)")
                    + F.lit(0.5).cast("decimal(2,1)"))
    return (
        ranked.join(F.broadcast(sizes), label, "left")
        .withColumn("is_test", F.col("rank") <= quota)
        .drop("rank", "__n")
    )
