"""Column profiles of the raw feeds and delivery timeliness of applications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.functions.cleaning import is_blank


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, NULLs, blank texts, distinct non-NULL values and longest text.

    Columns of all tables are stacked into narrow (table, column, value)
    rows, one stack per data type so values compare in their own type, then
    counted per distinct value (map-side partial counts absorb frequent
    values) and finally per column.  This avoids expanding every row once per
    distinct count.
    """
    by_type: dict[str, list[DataFrame]] = {}
    for table_name, df in tables.items():
        names_by_type: dict[str, list[str]] = {}
        for f in df.schema.fields:
            names_by_type.setdefault(f.dataType.simpleString(), []).append(f.name)
        for dtype, names in names_by_type.items():
            pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias("value")) for n in names])
            by_type.setdefault(dtype, []).append(
                df.select(F.lit(table_name).alias("table_name"), F.explode(pairs).alias("p"))
                .select("table_name", "p.column_name", "p.value"))
    frames = []
    for dtype, stacks in by_type.items():
        text = dtype == "string"
        stacked = stacks[0]
        for other in stacks[1:]:
            stacked = stacked.unionByName(other)
        values = stacked.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        v = F.col("value")
        frames.append(values.groupBy("table_name", "column_name").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            (F.sum(F.when(is_blank(v), F.col("n")).otherwise(0)) if text else F.lit(None)).cast("bigint").alias("blanks"),
            F.count(v).alias("distinct_values"),
            (F.max(F.length(v)) if text else F.lit(None)).cast("int").alias("max_length"),
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    # Columns of an empty table have their row too.
    columns = next(iter(tables.values())).sparkSession.createDataFrame(
        [(t, f.name, 0 if f.dataType.simpleString() == "string" else None) for t, df in tables.items() for f in df.schema.fields],
        "table_name string, column_name string, no_blanks bigint")
    return columns.join(out, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls")],
        F.coalesce("blanks", "no_blanks").alias("blanks"), F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "max_length")


def delivery_lateness(applications: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per application delivery: rows, distinct applications, late rows and the largest lag."""
    lag_hours = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) / 3.6e9
    return applications.groupBy("received_at").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("application_id").cast("bigint").alias("applications"),
        F.count_if(lag_hours > late_hours).cast("bigint").alias("late_rows"),
        F.max(lag_hours).alias("max_lag_hours"),
        F.min("submitted_at").alias("oldest_submitted_at"),
    )
