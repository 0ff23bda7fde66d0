"""Landing, staging and mart layers in the Spark catalog.

``create_layers`` declares three schemas and their typed tables, only where
absent, so it is safe to rerun.  ``load_landing`` fully refreshes the six
landing tables; each table is written to a new version folder and only then
repointed, so a failed load leaves the previous contents readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendflow.plans.feeds import FEEDS
from lendflow.plans.mart import ID_COLUMNS, LABEL
from lendflow.sources.storage import publish_table


def layer_specs(landing: dict[str, T.StructType], staging: dict[str, T.StructType], mart: T.StructType,
                keys: dict[str, tuple[str, ...]]) -> list[tuple]:
    """(layer, table, column, type, nullable, key_position) for every column of the three layers."""
    rows = []
    for table, schema in landing.items():
        rows += [("landing", table, f.name, f.dataType.simpleString(), True, None) for f in schema.fields]
    for table, schema in staging.items():
        k = keys[table]
        rows += [("stg", table, f.name, f.dataType.simpleString(), f.name not in k,
                  (k.index(f.name) + 1) if f.name in k else None) for f in schema.fields]
    rows += [("mart", "loan_default_features", f.name, f.dataType.simpleString(), f.name not in ID_COLUMNS, None)
             for f in mart.fields]
    return rows


def _declared(schema: T.StructType, keys: tuple[str, ...]) -> T.StructType:
    """Nullable columns, which is all that Spark's Parquet tables can declare; key columns say so in a comment."""
    return T.StructType([
        T.StructField(f.name, f.dataType, True, {"comment": f"key {keys.index(f.name) + 1}, not null"} if f.name in keys else {})
        for f in schema.fields])


def create_layers(spark: SparkSession, root: str, landing: dict[str, T.StructType],
                  staging: dict[str, T.StructType], mart: T.StructType) -> DataFrame:
    """Create schemas ``landing``, ``stg`` and ``mart`` and their tables if absent; list every column."""
    keys = {f.stage_table: f.keys for f in FEEDS}
    for layer in ("landing", "stg", "mart"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    tables = [("landing", t, s) for t, s in landing.items()] + [("stg", t, s) for t, s in staging.items()] + \
             [("mart", "loan_default_features", mart)]
    for layer, table, schema in tables:
        name = f"{layer}.{table}"
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, path=f"{root}/{layer}/{table}/v-initial", source="parquet",
                                      schema=_declared(schema, keys[table] if layer == "stg" else ()))
    return spark.createDataFrame(
        layer_specs(landing, staging, mart, keys),
        "layer string, table_name string, column_name string, data_type string, nullable boolean, "
        "key_position int",
    )


def load_landing(spark: SparkSession, root: str, tables: dict[str, DataFrame], schema: str = "landing") -> DataFrame:
    """Replace each landing table's contents; return each table's row count after the load."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    for table, df in tables.items():
        publish_table(df, f"{schema}.{table}", root)
    counts = None
    for table in tables:
        c = spark.table(f"{schema}.{table}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), F.col("rows").cast("bigint"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def mart_schema(mart: DataFrame) -> T.StructType:
    return T.StructType([f for f in mart.schema.fields if f.name != LABEL] +
                        [T.StructField(LABEL, T.IntegerType(), True)])
