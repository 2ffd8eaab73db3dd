"""Delimited text in and out, without losing NULLs, empty strings or spaces.

Written files put NULL as an unquoted empty field and an empty string as a
quoted one (``""``), keep leading and trailing spaces, and double embedded
quotes.  Reading maps only an *unquoted* empty field to NULL: Spark's reader
would also turn ``""`` into NULL if ``nullValue`` were the empty string, so
reading uses a sentinel that never occurs in text instead.
"""

from __future__ import annotations

import os
import shutil
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerlens.session import checkpoint_dir, run_dir
from ledgerlens.sources.files import join_files, file_system, is_mounted

# Never present in text; makes unquoted empty fields the only NULLs on read.
_READ_NULL_SENTINEL = "\u0000"
# Rows of a written file, at most: files whose text may hold line breaks are read whole.
FILE_ROWS = 500_000


def write_delimited(df: DataFrame, path: str, sep: str = ",", null_value: str = "",
                    single_file: bool = False) -> str:
    """Write ``df`` as UTF-8 delimited text with a header (no index column).

    With ``single_file`` the rows are written in parts, which tasks then copy to their
    places in the one file.  Stores that can't write a file at several places (object
    stores, HDFS) get it from a single task.
    """
    parallel = single_file and is_mounted(path) and is_mounted(checkpoint_dir(df.sparkSession))

    def write(rows: DataFrame, folder: str, header: bool = True) -> None:
        (rows.write.mode("overwrite").option("header", header).option("sep", sep)
         .option("encoding", "UTF-8").option("escape", '"').option("nullValue", null_value)
         .option("emptyValue", '""').option("maxRecordsPerFile", 0 if single_file else FILE_ROWS)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(folder))

    if not parallel:
        write(df.repartition(1) if single_file else df, path)
        return path
    spark, staged = df.sparkSession, run_dir(df.sparkSession, "delimited-parts")
    write(spark.createDataFrame([], df.schema).coalesce(1), f"{staged}/header")
    write(df, f"{staged}/rows", header=False)
    # Without rows this only makes the folder, or empties that of an earlier table.
    spark.createDataFrame([], "part int, row int").write.mode("overwrite").partitionBy("part").csv(path)
    target = os.path.join(file_system(path)[1], f"part-00000-{uuid.uuid4()}.csv")
    join_files(spark, _data_files(f"{staged}/header") + _data_files(f"{staged}/rows"), target)
    shutil.rmtree(file_system(staged)[1])
    return path


def _data_files(folder: str) -> list[str]:
    where = file_system(folder)[1]
    return sorted(os.path.join(where, name) for name in os.listdir(where) if name.startswith("part-"))


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   null_value: str | None = None, corrupt_column: str | None = None,
                   multiline: bool = True) -> DataFrame:
    """Read delimited text with a header under a fixed schema.

    Unquoted empty fields are NULL; so is ``null_value`` when given (e.g.
    ``'?'``).  With ``corrupt_column`` (a string field of ``schema``), rows that
    do not parse keep their raw text there instead of failing the read.
    """
    reader = (spark.read.schema(schema).option("header", True).option("sep", sep)
              .option("encoding", "UTF-8").option("escape", '"')
              .option("nullValue", null_value if null_value is not None else _READ_NULL_SENTINEL)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("multiLine", multiline))
    if corrupt_column:
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord",
                                                            corrupt_column)
    return reader.csv(path)


def read_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read delimited files with a header, inferring column types from the data.

    Inference costs an extra pass over the files; prefer ``read_delimited``
    with a fixed schema for large inputs.
    """
    return (spark.read.option("header", True).option("sep", sep).option("inferSchema", True)
            .option("escape", '"').option("nullValue", _READ_NULL_SENTINEL)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as comma-separated files with a header and read them back with its schema."""
    write_delimited(df, path)
    return read_delimited(df.sparkSession, path, df.schema)


def export_file(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as one comma-separated file with a header and return that file read back.

    Many tasks read it, unless a text holds a line break: then one reads it whole.
    """
    spark = df.sparkSession
    write_delimited(df, path, single_file=True)
    broken = False
    if any(isinstance(f.dataType, StringType) for f in df.schema):
        # A row that ends within a text leaves a quote open, so its first line has an odd number of them.
        line = F.col("value")
        quotes = F.length(line) - F.length(F.translate(line, '"', ""))
        broken = not spark.read.option("lineSep", "\n").text(path).where((quotes % 2 == 1) | line.contains("\r")).isEmpty()
    return read_delimited(spark, path, df.schema, multiline=broken)
