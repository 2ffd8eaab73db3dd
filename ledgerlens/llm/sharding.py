"""Weighted rendezvous hashing of records over shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.numbering import number_within
from ledgerlens.llm.tables import read

ROW_OVERHEAD = 16  # bytes that a record takes besides its text


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 .. len(weights) - 1) that ``key`` belongs to.

    Every shard draws a number for the key and the highest draw wins.  A draw
    depends only on the key, the shard's number and its weight, so one more
    shard takes rows only into itself, and each shard receives a share of the
    rows in proportion to its weight.  A NULL key is a key like any other; a
    shard of weight 0 receives nothing.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must be non-negative, with one above 0")
    draws = []
    for shard, weight in enumerate(weights):
        if weight:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
            uniform = (bits + 0.5) / F.lit(float(2 ** 53))
            draws.append(F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("draw"),
                                  F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float], added_weight: float | None = None) -> DataFrame:
    """Deal documents over weighted shards and give each a place in its shard.

    Returns doc_id, size (UTF-8 bytes of the text plus a fixed overhead),
    text_crc32, shard, slot (0, 1, ... without gaps in each shard) and
    grown_shard, where the row would live with one more shard of
    ``added_weight`` (the mean weight by default).  NULL and empty texts have
    0 bytes.  Repeated keys share a shard and get slots of their own.
    """
    weights = [float(w) for w in weights]
    added = sum(weights) / max(1, len(weights)) if added_weight is None else added_weight
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    rows = docs.select(F.col("doc_id"), (F.length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"),
                       rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
                       rendezvous_shard(F.col("doc_id"), [*weights, added]).alias("grown_shard"))
    return number_within(rows, "shard", ["doc_id"], "slot")


def sharded_corpus(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """All documents over equal shards by their key, ready for a data loader."""
    return (shard_documents(read(spark, folder, "documents"), [1.0] * shards)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))
