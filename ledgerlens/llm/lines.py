"""Repeated runs of lines, found by winnowed fingerprints and removed where they come later.

The windows are the shortest stretches of neighbouring lines with enough words.
Each window chooses its line with the smallest hash as a fingerprint, so equal
windows choose alike and every long enough repeat shares one.  Fingerprints whose
line stands elsewhere too are extended both ways over the windows that chose
them; windows with an earlier copy join into runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlens.llm.tables import materialise, read
from ledgerlens.llm.words import mixed
from ledgerlens.session import ship_by_value

BASE = np.uint64(0x9E3779B97F4A7C17)  # weighs the lines of a stretch by their place
INVERSE = np.uint64(pow(int(BASE), -1, 2 ** 64))


def line_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash and a word count for each line; white space and the case of A-Z make no difference."""
    words = [line.encode("utf-8", "surrogatepass").lower().split() for line in text.split("\n")]
    return (np.array([xxh3_64_intdigest(b" ".join(w)) for w in words], np.uint64),
            np.array([len(w) for w in words], np.int32))


def stretches(hashes: np.ndarray, words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and key of the shortest stretches of at least ``least_words`` words from and up to each line.

    Equal stretches have equal keys, wherever they stand; blank lines count.
    """
    n = len(hashes)
    total = np.append(0, np.cumsum(words))
    lines = np.arange(n)
    ends = np.searchsorted(total, total[:-1] + least_words)
    starts = np.searchsorted(total, total[1:] - least_words, "right") - 1
    pairs = np.concatenate([(lines * (n + 1) + ends)[ends <= n], (starts * (n + 1) + lines + 1)[starts >= 0]])
    starts, ends = np.divmod(np.unique(pairs), n + 1)
    weights = np.cumprod(np.full(n, BASE))
    sums = np.append(np.uint64(0), np.cumsum(hashes * weights))
    moved = np.cumprod(np.full(n, INVERSE))[starts]  # takes the weight of a stretch's first line back out
    return starts, ends, mixed((sums[ends] - sums[starts]) * moved + (ends - starts).astype(np.uint64))


def fingerprints(hashes: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The line that each stretch chooses: that with the smallest hash, the first of equal ones, never a blank one."""
    order = np.lexsort((hashes, words == 0))
    rank = np.append(order, len(order))
    rank[order] = np.arange(len(order))
    return order[np.minimum.reduceat(rank, np.column_stack([starts, ends]).ravel())[::2]]


def _winnowed(cut: Callable[[str], tuple[np.ndarray, np.ndarray]], least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                hashes, sizes = cut(text.as_py() or "")
                starts, ends, keys = stretches(hashes, sizes, least)
                if len(starts):
                    chosen = fingerprints(hashes, sizes, starts, ends)
                    order = np.argsort(chosen, kind="stable")
                    own, windows = np.unique(chosen, return_counts=True)
                    found.append((np.full(len(own), doc_id, np.int64), hashes[own].view(np.int64), windows,
                                  starts[order].astype(np.int32), ends[order].astype(np.int32), keys[order].view(np.int64)))
            if found:
                ids, marks, windows, *lists = map(np.concatenate, zip(*found))
                offsets = pa.array(np.append(0, np.cumsum(windows)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(marks), *(pa.ListArray.from_arrays(offsets, pa.array(x)) for x in lists)],
                    names=["doc_id", "mark", "start", "end", "key"])
    return run


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the stretches of each document that overlap or touch."""
    for batch in batches:
        ids, starts, ends = [np.empty(0, np.int64)], [np.empty(0, np.int32)], [np.empty(0, np.int32)]
        for doc_id, start, end in zip(batch.column("doc_id").to_pylist(), batch.column("starts"), batch.column("ends")):
            start, end = np.sort(start.values.to_numpy()), np.sort(end.values.to_numpy())
            apart = start[1:] > end[:-1]
            starts.append(start[np.append(True, apart)])
            ends.append(end[np.append(apart, True)])
            ids.append(np.full(len(starts[-1]), doc_id, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, starts, ends)], names=["doc_id", "start", "end"])


def earlier_runs(docs: DataFrame, cut: Callable[[str], tuple[np.ndarray, np.ndarray]], least: int) -> DataFrame:
    """Stretches of neighbouring pieces, of size ``least`` or more together, that stand earlier in the corpus.

    ``cut`` gives the hashes and sizes of a text's pieces.  Earlier means in a
    document with a smaller doc_id, or further up in the same one; rows with the
    same doc_id and text count as one, rows without doc_id take no part.  Returns
    doc_id, ``start`` (from 0) and ``end`` (exclusive); stretches of a document
    neither overlap nor touch.  Only windows around fingerprints that occur more
    than once are compared; fingerprint and window hash must both agree.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    found = materialise(texts.mapInArrow(_winnowed(cut, least),
                                         "doc_id long, mark long, start array<int>, end array<int>, key array<long>"), "fingerprints")
    shared = materialise(found.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark"), "shared-fingerprints")
    windows = materialise(found.join(shared, "mark", "left_semi"), "windows").select(
        "doc_id", "mark", F.inline(F.arrays_zip("start", "end", "key")))
    first = materialise(windows.groupBy("mark", "key").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
                        .where("n > 1").select("mark", "key", F.col("first.doc_id").alias("first_id"),
                                               F.col("first.start").alias("first_start")), "repeated-windows")
    return (windows.join(first, ["mark", "key"]).where("doc_id <> first_id or start <> first_start")
            .groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
            .mapInArrow(_joined, "doc_id long, start int, end int"))


def repeated_runs(docs: DataFrame, least_words: int = 8) -> DataFrame:
    """The lines that belong to a run of at least ``least_words`` words that stands earlier; see ``earlier_runs``."""
    return earlier_runs(docs, line_hashes, least_words)


def drop_repeated_lines(docs: DataFrame, least_words: int = 8) -> DataFrame:
    """Delete repeated runs from the texts; the columns stay those of ``docs``.

    See ``repeated_runs``.  A document of which nothing but white space is left is
    dropped, since all it said stands elsewhere; texts that were NULL, empty or
    blank before stay as they are.
    """
    runs = (repeated_runs(docs, least_words).groupBy(F.col("doc_id").alias("__id"))
            .agg(F.collect_list(F.struct("start", "end")).alias("__runs")))
    kept = F.expr("array_join(filter(split(text, '\\n', -1), "
                  "(line, i) -> not exists(__runs, r -> i >= r.start and i < r.end)), '\\n')")
    joined = docs.join(runs, docs["doc_id"].cast("long") == runs["__id"], "left").withColumn(
        "text", F.when(F.col("__runs").isNull(), F.col("text")).otherwise(kept))
    return joined.where(F.col("__runs").isNull() | F.col("text").rlike(r"\S")).select(docs.columns)


def corpus_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with each repeated run of lines left only where it first stands."""
    return drop_repeated_lines(read(spark, folder, "documents"))


ship_by_value(__name__)
