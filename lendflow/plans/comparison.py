"""Compare a table with its copy by content, and say where they differ.

Most of a copy is right, so ranges of keys are compared first by the number of their rows and by sums
of row hashes, which no order of rows changes.  Only rows in ranges that differ are then compared one by
one, by 128 bits that stand for the whole row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.operators.upsert import row_identity


def differing_ranges(original: DataFrame, copy: DataFrame, keys: tuple[str, ...], width: int = 100) -> DataFrame:
    """Ranges of ``width`` consecutive values of the first key whose rows differ between a table and its copy.

    Gives range_start, original_rows, copy_rows and differing_keys, the number of distinct keys with
    differing rows.  Rows count as often as they occur; NULL equals NULL and NaN equals NaN.  Both tables have the
    same columns and types, in any order.  Rows whose first key is NULL form a range of their own.
    """
    columns = original.columns

    def side(df: DataFrame, sign: int) -> DataFrame:
        return df.select((df[keys[0]] - F.pmod(df[keys[0]], F.lit(width))).alias("range_start"),
                         F.struct(*[df[k] for k in keys]).alias("key"), row_identity(columns).alias("row"), F.lit(sign).alias("sign"))

    rows = side(original, 1).unionAll(side(copy, -1))
    digest = F.col("row.a")
    # Halves of the hashes, since whole ones would overflow a sum.
    half = lambda x: F.sum(F.col("sign") * x)
    suspects = (
        rows.groupBy("range_start")
        .agg(F.count_if(F.col("sign") > 0).alias("original_rows"), F.count_if(F.col("sign") < 0).alias("copy_rows"),
             half(digest.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"), half(F.shiftrightunsigned(digest, 32)).alias("high"))
        .where("original_rows <> copy_rows OR low <> 0 OR high <> 0")
        .select(F.col("range_start").alias("suspect"), "original_rows", "copy_rows")
    )
    found = ["range_start", "original_rows", "copy_rows"]
    unequal = (rows.join(suspects, F.col("range_start").eqNullSafe(F.col("suspect")))
               .groupBy(*found, "key", "row").agg(F.sum("sign").alias("surplus")).where("surplus <> 0"))
    return (unequal.select(*found, "key").distinct()
            .groupBy(*found).agg(F.count(F.lit(1)).alias("differing_keys")))


def compare_copies(tables: dict[str, tuple[DataFrame, DataFrame, tuple[str, ...]]], width: int = 100) -> DataFrame:
    """``differing_ranges`` of each named (original, copy, keys), with the table's name."""
    out = None
    for name, (original, copy, keys) in tables.items():
        ranges = differing_ranges(original, copy, keys, width).select(F.lit(name).alias("table_name"), "*")
        out = ranges if out is None else out.unionByName(ranges)
    return out
