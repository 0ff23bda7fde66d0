"""File-system helpers and atomic table publishing.

Paths go through Hadoop's FileSystem API, so they work the same on a local
disk, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short digest of the names, sizes and modification times of a table's files."""
    p, fs = _fs(spark, path)
    # One call lists all files as text; reading a file must not change the digest.
    files = spark.sparkContext._jvm.org.apache.commons.lang3.ArrayUtils.toString(fs.listStatus(p)) if fs.exists(p) else ""
    return hashlib.sha256((path + re.sub(r"access_time=\d+", "", files)).encode()).hexdigest()[:16]


def _complete(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, f"{path}/v-*/_SUCCESS")
    return sorted(x.getPath().getParent().toString() for x in fs.globStatus(p) or [])


def stored_once(spark: SparkSession, path: str, build) -> DataFrame:
    """The table stored under ``path``, built (by calling ``build``) if no complete version of it exists.

    Every build writes a version folder of its own, so sessions that build the
    same table at once don't disturb each other.
    """
    if not _complete(spark, path):
        build().write.option("compression", "zstd").parquet(f"{path}/v-{uuid.uuid4().hex}")
    return spark.read.parquet(_complete(spark, path)[0])


def stored_by_key(spark: SparkSession, path: str, build, *keys: str) -> DataFrame:
    """Like ``stored_once``, but cut into buckets by ``keys``: tables stored so are joined and grouped on them without a shuffle.

    There are as many buckets as the session has shuffle partitions.  A session with another number stores the table anew.
    The table is best built from rows dealt by the same keys, so that each bucket is one file.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{path}/by-{'-'.join(keys)}-{buckets}"
    name_of = lambda version: f"default.layer_{version.rpartition('/v-')[2]}"
    if not _complete(spark, path):
        version = f"{path}/v-{uuid.uuid4().hex}"
        build().write.bucketBy(buckets, *keys).sortBy(*keys).option("compression", "zstd").option("path", version).saveAsTable(name_of(version))
    version = _complete(spark, path)[0]
    if not spark.catalog.tableExists(name_of(version)):
        columns = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in spark.read.parquet(version).schema)
        by = ", ".join(keys)
        spark.sql(f"CREATE TABLE {name_of(version)} ({columns}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) "
                  f"INTO {buckets} BUCKETS LOCATION '{version}'")
    return spark.table(name_of(version))


def publish_table(df: DataFrame, table: str, root: str) -> str:
    """Replace a catalog table's contents atomically.

    The rows are written to a new version folder under ``root`` first; only
    then is the table pointed at it.  A failed write leaves the table on its
    previous version.  Returns the version folder.
    """
    spark = df.sparkSession
    version = f"{root.rstrip('/')}/{table.replace('.', '/')}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{version}'")
    return version
