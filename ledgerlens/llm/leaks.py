"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes some of the words in a window and skips the others by a fixed mask,
so a few substituted words don't hide a copy.  Seeds of the documents are first
held against a bit table of fixed size, then joined with those of the benchmark;
around each hit the words themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import ids_and_text, materialise, read
from ledgerlens.llm.words import mixed, word_hashes
from ledgerlens.session import ship_by_value

# 1: the word counts, 0: any word.  The first two find any ten equal words with one other word
# among them, wherever it stands; the longer ones find most stretches with more.
MASKS = ("1111111", "11110001111", "111010011011", "110111001011", "101100111101")
TABLE_BITS = 24  # the bit table takes 2 MB, whatever the benchmark's size


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """One hash for each window of word hashes, of the places that ``mask`` selects."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, int(mask, 2) * 2 + 1, np.uint64)
    for place in (i for i, c in enumerate(mask) if c == "1"):
        total = (total ^ words[place:place + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return mixed(total)


def item_masks(length: int, least_shared: int, least_words: int) -> list[str]:
    """The masks for an item: those that fit, or all of its words if none of them may differ."""
    if length < least_words:
        return []
    return [m for m in MASKS if len(m) <= length and length > least_shared] or ["1" * length]


def _item_seeds(least_shared: int, least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(item_id, mask, place, int(seed))
                    for item_id, text in zip(batch.column("item_id").to_pylist(), batch.column("text"))
                    for words in [word_hashes(text.as_py())]
                    for mask in item_masks(len(words), least_shared, least_words)
                    for place, seed in enumerate(seeds(words, mask).view(np.int64))]
            yield pa.RecordBatch.from_pylist([dict(zip(("item_id", "mask", "item_place", "seed"), r)) for r in rows],
                                             pa.schema([("item_id", pa.int64()), ("mask", pa.string()), ("item_place", pa.int32()),
                                                        ("seed", pa.int64())]))
    return run


def shared_stretch(own: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """The stretch with most equal words where ``item`` is laid ``shift`` words into ``own``.

    At most one word in four of it differs.  Returns start and end in ``own`` and
    the number of equal words.
    """
    low, high = max(0, shift), min(len(own), len(item) + shift)
    equal = own[low:high] == item[low - shift:high - shift]
    total = np.append(0, np.cumsum(np.where(equal, 1, -3)))  # doesn't fall over a stretch that is equal enough
    count = np.append(0, np.cumsum(equal))
    starts = np.searchsorted(-np.minimum.accumulate(total), -total)
    end = int((count - count[starts]).argmax())
    start = int(starts[end])
    start += int(equal[start:end].argmax()) if end > start else 0
    return low + start, low + end, int(count[end] - count[start])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_shared: int = 10, least_words: int = 5) -> DataFrame:
    """Stretches that documents share with benchmark items, up to some substituted words.

    ``benchmark`` has item_id and text.  A stretch counts if it has at least
    ``least_shared`` equal words, or all words of a shorter item; at most one word
    in four may differ.  Every stretch with one differing word is found, and most with
    more.  Items of fewer than ``least_words`` words are too common
    to mean anything and match nothing, like NULL and empty texts.  Returns
    doc_id, item_id, start, end (words of the document) and equal_words.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    wanted = materialise(items.mapInArrow(_item_seeds(least_shared, least_words), "item_id long, mask string, item_place int, seed long"), "benchmark-seeds")
    masks = sorted(r["mask"] for r in wanted.select("mask").distinct().collect())
    bits = np.zeros(1 << TABLE_BITS, bool)
    slot = F.shiftrightunsigned("seed", 64 - TABLE_BITS).cast("int").alias("slot")
    bits[wanted.select(slot).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    table = docs.sparkSession.sparkContext.broadcast(np.packbits(bits, bitorder="little").tobytes())

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(table.value, np.uint8)
        for batch in batches:
            ids, places, found = [np.empty(0, np.int64)], [np.empty(0, np.int32)], [np.empty(0, np.int64)]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = word_hashes(text.as_py())
                for mask in masks:
                    own = seeds(words, mask)
                    at = own >> np.uint64(64 - TABLE_BITS)
                    hit = np.flatnonzero(known[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1)
                    ids.append(np.full(len(hit), doc_id, np.int64))
                    places.append(hit.astype(np.int32))
                    found.append(own[hit].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, places, found)], names=["doc_id", "place", "seed"])

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, laid in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("laid")):
                own = word_hashes(text.as_py())
                for item_id, item_text, shifts in ((x["item_id"], x["item"], x["shifts"]) for x in laid.as_py()):
                    item = word_hashes(item_text)
                    for start, end, equal in {shared_stretch(own, item, shift) for shift in shifts}:
                        if equal >= min(least_shared, len(item)):
                            out.append({"doc_id": doc_id, "item_id": item_id, "start": start, "end": end, "equal_words": equal})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int32()),
                                                             ("end", pa.int32()), ("equal_words", pa.int32())]))

    texts = ids_and_text(docs)
    aligned = (texts.mapInArrow(hits, "doc_id long, place int, seed long").join(wanted, "seed")
               .groupBy("doc_id", "item_id").agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts")))
    laid = (materialise(aligned, "benchmark-hits").join(items.withColumnRenamed("text", "item"), "item_id")
            .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "item", "shifts")).alias("laid")))
    return texts.join(laid, "doc_id").mapInArrow(verified, "doc_id long, item_id long, start int, end int, equal_words int")


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no stretch with the benchmark, with their columns."""
    leaked = benchmark_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, whether it is contaminated, and by which benchmark items."""
    docs = read(spark, folder, "documents")
    found = (benchmark_leaks(docs, read(spark, folder, "benchmark")).groupBy("doc_id")
             .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    return docs.select(F.col("doc_id").cast("long")).join(found, "doc_id", "left").select(
        "doc_id", F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"))


ship_by_value(__name__)
