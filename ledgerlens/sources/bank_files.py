"""Load the bank's semicolon-separated extracts into typed tables, quarantining bad rows.

Each file is read as text columns first, then every column is converted with
``try_cast``: a row whose field count is wrong, or with a non-empty value that
does not convert to its column's type, goes to ``_quarantine/<table>`` with
its raw fields; all other rows go to the table.  Nothing is dropped silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens.sources.delimited import read_delimited
from ledgerlens.sources.schemas import BANK_TABLES, SCHEMAS

_CORRUPT = "_corrupt_record"


def read_bank_file(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Typed rows of one extract plus ``_bad``: true for rows that failed to parse."""
    schema = SCHEMAS[table]
    text = StructType([StructField(f.name, StringType(), True) for f in schema.fields]
                      + [StructField(_CORRUPT, StringType(), True)])
    # Line-by-line (splittable) reading: one large extract still spreads over
    # many tasks.  A quoted field with a line break would split its row, and
    # both halves then fail to parse and go to quarantine.
    raw = read_delimited(spark, path, text, sep=";",
                         corrupt_column=_CORRUPT, multiline=False)
    # A '?' stands for a missing number or date; in a text column it is text.
    raw = raw.select(*[F.col(f.name) if isinstance(f.dataType, StringType) else
                       F.nullif(F.col(f.name), F.lit("?")).alias(f.name) for f in schema.fields], _CORRUPT)
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    failed = F.col(_CORRUPT).isNotNull()
    for f in schema.fields:
        if not isinstance(f.dataType, StringType):
            failed = failed | (F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull())
    return raw.select(*typed, failed.alias("_bad"),
                      F.to_json(F.struct(*[F.col(f.name) for f in schema.fields],
                                         F.col(_CORRUPT))).alias("_raw"))


def ingest_bank_files(spark: SparkSession, source_dir: str, target_dir: str,
                      tables: Sequence[str] = BANK_TABLES) -> DataFrame:
    """Load ``<source_dir>/<table>.csv`` for each table into ``<target_dir>/<table>`` (Parquet).

    Returns one row per table: ``table, rows_read, rows_loaded, rows_rejected``.
    """
    report = []
    for table in tables:
        rows = read_bank_file(spark, f"{source_dir.rstrip('/')}/{table}.csv", table)
        rows = rows.persist(StorageLevel.DISK_ONLY)
        fields = [f.name for f in SCHEMAS[table].fields]
        rows.filter(~F.col("_bad")).select(*fields).write.mode("overwrite").parquet(
            f"{target_dir.rstrip('/')}/{table}")
        rows.filter(F.col("_bad")).select("_raw").write.mode("overwrite").parquet(
            f"{target_dir.rstrip('/')}/_quarantine/{table}")
        counts = rows.agg(F.count(F.lit(1)).alias("read"), F.count_if(F.col("_bad")).alias("bad")).first()
        rows.unpersist()
        report.append((table, counts["read"], counts["read"] - counts["bad"], counts["bad"]))
    return spark.createDataFrame(
        report, "table string, rows_read long, rows_loaded long, rows_rejected long")
