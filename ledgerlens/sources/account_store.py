"""A ledger stored as one folder per account, for per-account extracts and pruned reads.

Rows are rebalanced on ``account_id`` before they are written: adaptive
execution then splits a hot account's rows over several tasks (several files
in its folder) and packs small accounts together, instead of one task per
account or one task holding a tenth of the ledger.

A store has as many folders as accounts, so the cost of a folder decides.  Tasks
write and count the small files with Arrow, and ``_folders`` lists the folders, so
that nobody has to search the store for them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.dataset
import pyarrow.parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.session import ship_by_value
from ledgerlens.sources.files import file_system

# The name that Spark gives to the folder of rows without a key.
_NO_KEY = "__HIVE_DEFAULT_PARTITION__"


def _write_folders(path: str):
    """Write rows sorted by ``_folder`` into their folders; yields the folders written to.

    A file gets its final name once it is complete, the same one at each attempt of
    a task, so retries leave no row twice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(path)
        name, draft = f"part-{TaskContext.get().partitionId():05d}.parquet", f".{uuid.uuid4().hex}"
        folder, writer, done = None, None, []

        def finish() -> None:
            if writer is not None:
                writer.close()
                system.move(f"{root}/{folder}/{draft}", f"{root}/{folder}/{name}")
                done.append(folder)

        for batch in batches:
            rows = batch.drop_columns(["_folder"])
            runs = pa.compute.run_end_encode(batch.column("_folder"))
            start = 0
            for end, own in zip(runs.run_ends.to_pylist(), runs.values.to_pylist()):
                if own != folder:
                    finish()
                    folder = own
                    system.create_dir(f"{root}/{folder}")
                    writer = pa.parquet.ParquetWriter(f"{root}/{folder}/{draft}", rows.schema, filesystem=system)
                writer.write_batch(rows.slice(start, end - start))
                start = end
        finish()
        yield pa.RecordBatch.from_pydict({"folder": pa.array(done, pa.string())})
    return run


def write_by_account(postings: DataFrame, path: str, key: str = "account_id") -> str:
    """Write ``postings`` under ``path/<key>=<id>/``, one folder per account."""
    path = path.rstrip("/")
    # Without rows this only makes the folder, or empties that of an earlier store.
    postings.limit(0).write.mode("overwrite").partitionBy(key).parquet(path)
    folder = F.concat(F.lit(f"{key}="), F.coalesce(F.col(key).cast("string"), F.lit(_NO_KEY)))
    (postings.hint("rebalance", key).withColumn("_folder", folder).drop(key).sortWithinPartitions("_folder")
     .mapInArrow(_write_folders(path), "folder string").write.parquet(f"{path}/_folders"))
    return path


def read_store(spark: SparkSession, path: str, schema: StructType | None = None,
               key: str = "account_id") -> DataFrame:
    """The whole store; a filter on ``key`` prunes folders before any file is opened."""
    df = spark.read.parquet(path)
    df = df.withColumn(key, F.col(key).cast("long"))
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df


def read_account_folder(spark: SparkSession, path: str, account_id: int,
                        key: str = "account_id") -> DataFrame:
    """One account's rows, read from its own folder alone."""
    folder = f"{path.rstrip('/')}/{key}={account_id}"
    return spark.read.parquet(folder).withColumn(key, F.lit(account_id).cast("long"))


def _count_rows(path: str):
    """The number of rows in the files of each folder."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(path)
        for batch in batches:
            counts = [pa.dataset.dataset(f"{root}/{folder}", filesystem=system, format="parquet").count_rows()
                      for folder in batch.column("folder").to_pylist()]
            yield pa.RecordBatch.from_pydict({"folder": batch.column("folder"), "rows": pa.array(counts, pa.int64())})
    return run


def rows_per_account(spark: SparkSession, path: str, key: str = "account_id") -> DataFrame:
    """``(key, rows)`` of the written store."""
    path = path.rstrip("/")
    folders = spark.read.schema("folder string").parquet(f"{path}/_folders").distinct()
    own = F.substring_index("folder", "=", -1)
    return (folders.repartition(spark.sparkContext.defaultParallelism * 4, "folder")
            .mapInArrow(_count_rows(path), "folder string, rows long")
            .select(F.nullif(own, F.lit(_NO_KEY)).cast("long").alias(key), "rows"))


ship_by_value(__name__)
