"""A Parquet table keyed by one column, updated by upserts (merge by key).

Each upsert writes a complete new version ``<path>/version=<n>`` from the
current version without the batch's keys plus the batch, and Spark's job
commit marks the version with ``_SUCCESS``; readers take the newest committed
version.  An interrupted upsert leaves an uncommitted folder that readers
ignore, and re-applying a batch yields a version with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers under ``path`` whose write completed."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest committed version (empty with ``schema`` before the first upsert)."""
    versions = committed_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/version={versions[-1]:08d}")


def upsert(spark: SparkSession, path: str, batch: DataFrame, key: str,
           order_col: str | None = None) -> int:
    """Merge ``batch`` into the table by ``key``: stored rows with a batch key are replaced.

    Within the batch, the last row per key (by ``order_col``) wins; without
    ``order_col`` the batch must hold one row per key or exact copies.
    Returns the new version number.
    """
    schema = StructType([f for f in batch.schema.fields if f.name != order_col])
    cols = [f.name for f in schema.fields]
    if order_col:
        latest = batch.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_r"))
        incoming = latest.select("_r.*")
    else:
        incoming = batch.select(*cols).dropDuplicates([key])
    current = read_current(spark, path, schema)
    merged = current.join(incoming.select(key), key, "left_anti").unionByName(incoming)
    versions = committed_versions(spark, path)
    version = (versions[-1] + 1) if versions else 1
    merged.write.mode("overwrite").parquet(f"{path.rstrip('/')}/version={version:08d}")
    return version
