"""Structured Streaming over ledger postings.

``ingest_ledger``: postings arrive as files; copies of a ``trans_id`` may come
any number of micro-batches after the original, and late postings carry old
dates, so no watermark can bound the de-duplication.  The ledger itself is the
memory: each micro-batch looks its ``trans_id``s up there and is written under
``batch=<id>`` without those found.  A replayed batch looks at earlier batches only
and overwrites its own folder, so the ledger is exactly-once across stops and
restarts, and no executor holds the ids in its state.

``stream_account_features``: the same de-duplicated postings feed a streaming
aggregation per account.  In update mode each micro-batch emits the new
feature row of every account it touched; ``foreachBatch`` writes those rows
under ``batch=<id>`` (overwriting that batch's folder, so a replayed batch is
idempotent) and ``current_account_features`` reads the newest row per
account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.dates import months_30d, yymmdd_to_date
from ledgerlens.functions.ledger import signed_amount
from ledgerlens.operators.features import ACCOUNT_FEATURES
from ledgerlens.sources.schemas import TRANS


def posting_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Postings read as a stream of Parquet files, in arrival order."""
    reader = spark.readStream.schema(TRANS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _append_new(postings: DataFrame, target_dir: str, checkpoint: str) -> StreamingQuery:
    """Append each new ``trans_id`` of a stream once to the Parquet table at ``target_dir``."""
    target, schema = target_dir.rstrip("/"), postings.schema
    # An empty first batch, so that there is always a table to look in.
    postings.sparkSession.createDataFrame([], schema).write.mode("ignore").parquet(f"{target}/batch=-1")

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        stored = rows.sparkSession.read.schema(schema).parquet(target).where(F.col("batch") < batch_id)
        # An id may be missing once; equality alone doesn't see that it is there already.
        if not stored.where(F.col("trans_id").isNull()).isEmpty():
            rows = rows.where(F.col("trans_id").isNotNull())
        # One shuffle of the batch by id serves both steps.  Copies are few, so none are looked for before it.
        (rows.repartition("trans_id").dropDuplicates(["trans_id"])
         .join(stored.select("trans_id"), "trans_id", "left_anti").select(*schema.names)
         .write.mode("overwrite").parquet(f"{target}/batch={batch_id}"))

    return (postings.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def ingest_ledger(spark: SparkSession, source_dir: str, target_dir: str, checkpoint: str,
                  files_per_batch: int | None = None) -> StreamingQuery:
    """Append each new ``trans_id`` once to the Parquet ledger at ``target_dir``.

    Runs until the files present are processed (``availableNow``); run it
    again, with the same checkpoint, to pick up files that arrived since.
    """
    return _append_new(posting_stream(spark, source_dir, files_per_batch), target_dir, checkpoint)


def read_ledger(spark: SparkSession, target_dir: str) -> DataFrame:
    """The postings ingested so far."""
    return spark.read.schema(TRANS).parquet(target_dir).drop("batch")


def _feature_aggregates():
    a = F.col("amount")
    neg = F.when(a < 0, a)
    day = yymmdd_to_date("date")
    return [
        F.stddev_samp(a).alias("amount_std"), F.avg(a).alias("amount_mean"),
        F.count(a).alias("num_transactions"),
        F.abs(F.coalesce(F.sum(neg), F.lit(0.0))).alias("total_withdrawn"),
        F.abs(F.coalesce(F.avg(neg), F.lit(0.0))).alias("average_withdrawn"),
        F.stddev_samp("balance").alias("balance_std"), F.avg("balance").alias("balance_mean"),
        F.min(day).alias("_first"), F.max(day).alias("_last"),
    ]


def stream_account_features(spark: SparkSession, source_dir: str, table_dir: str,
                            checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep one feature row per account current in ``table_dir`` as postings stream in.

    First takes in the files present, ``files_per_batch`` at a time, into a ledger kept
    with the checkpoint, then starts the aggregation over what is new there.  That ledger
    holds signed amounts instead of text, so copies are dropped by hashing, not by sorting.
    """
    checkpoint = checkpoint.rstrip("/")
    postings = posting_stream(spark, source_dir, files_per_batch).select(
        "trans_id", "account_id", "date", signed_amount().alias("amount"), "balance")
    _append_new(postings, f"{checkpoint}/postings", f"{checkpoint}/ingest").awaitTermination()
    new = spark.readStream.schema(postings.schema).parquet(f"{checkpoint}/postings")
    features = new.groupBy("account_id").agg(*_feature_aggregates()).select(
        "account_id", *ACCOUNT_FEATURES[:-1], months_30d("_first", "_last").alias("date_diff"))

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch={batch_id}")

    return (features.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", f"{checkpoint}/features").trigger(availableNow=True).start())


def current_account_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest feature row of every account in the update table."""
    rows = spark.read.parquet(table_dir)
    latest = rows.groupBy("account_id").agg(
        F.max_by(F.struct(*ACCOUNT_FEATURES), F.col("batch")).alias("_r"))
    return latest.select("account_id", "_r.*")
