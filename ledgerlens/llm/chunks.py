"""Repeated passages found by content-defined chunking.

Texts are cut where a gear rolling hash of the last 32 bytes has its top bits
clear, so the same passage is cut alike wherever it stands and an insertion only
changes the chunks that it touches.  Chunks are compared by digest over the whole
corpus; long enough rows of chunks that stood together before are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlens.llm.lines import earlier_runs
from ledgerlens.llm.tables import ids_and_text, read
from ledgerlens.session import ship_by_value

SMALLEST, LARGEST, CUT_BITS = 24, 256, 5  # bytes; a cut is due every 2 ** CUT_BITS bytes after SMALLEST
_GEAR = np.random.default_rng(3).integers(0, 2 ** 32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: the sum of the last 32 bytes' numbers, each doubled once per later byte."""
    hashes = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        hashes[width:] += hashes[:-width] << np.uint32(width)
    return hashes


def _character_start(data: bytes, at: int) -> int:
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at += 1
    return at


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of a UTF-8 text end; never within a character."""
    if not data:
        return []
    octets = np.frombuffer(data, np.uint8)
    due = np.flatnonzero(gear_hashes(octets) >> np.uint32(32 - CUT_BITS) == 0) + 1
    ends, start = [], 0
    for cut in [*due.tolist(), len(data)]:
        while cut - start > LARGEST:
            start += LARGEST
            ends.append(start)
        if cut - start >= SMALLEST:
            ends.append(cut)
            start = cut
    if start < len(data):
        ends.append(len(data))
    return sorted({_character_start(data, end) for end in ends})


def chunk_digests(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The digest and the bytes of each chunk of a text."""
    data = text.encode("utf-8", "surrogatepass")
    ends = chunk_ends(data)
    begins = [0, *ends[:-1]] if ends else []
    return (np.array([xxh3_64_intdigest(data[a:b]) for a, b in zip(begins, ends)], np.uint64),
            np.array(ends, np.int64) - np.array(begins, np.int64))


def drop_repeated_passages(docs: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Remove passages that occurred before, in an earlier document or earlier in the same one.

    A passage is a row of neighbouring chunks, of ``least_bytes`` UTF-8 bytes or
    more, that stand together in one earlier place (by doc_id, then position).
    Overlapping and touching passages are removed as one.  Returns doc_id, text
    without them, removed_bytes and removed, the (start, end) byte ranges in the
    old text.  NULL and empty texts come back empty; a text that only repeats
    others comes back empty too.  Repeated rows come back as often as they went
    in, each treated alike; doc_id must tell different texts apart.
    """
    texts = ids_and_text(docs)
    later = (earlier_runs(texts, chunk_digests, least_bytes).groupBy("doc_id")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, sizes, ranges = [], [], []
            for text, repeated in zip(batch.column("text"), batch.column("runs")):
                data, at, kept = text.as_py().encode("utf-8", "surrogatepass"), 0, []
                edges = [0, *chunk_ends(data)] if repeated.is_valid else []
                runs = [(edges[run["start"]], edges[run["end"]]) for run in repeated.as_py() or () if run["end"] < len(edges)]
                for start, end in runs:
                    kept.append(data[at:start])
                    at = end
                left.append(b"".join([*kept, data[at:]]).decode("utf-8", "replace"))
                sizes.append(sum(end - start for start, end in runs))
                ranges.append([{"start": a, "end": b} for a, b in runs])
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(left, pa.string()), pa.array(sizes, pa.int64()),
                                              pa.array(ranges, span)], names=["doc_id", "text", "removed_bytes", "removed"])

    return texts.join(later, "doc_id", "left").mapInArrow(
        cut, "doc_id long, text string, removed_bytes long, removed array<struct<start int, end int>>")


def corpus_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with each repeated passage left only where it first stands."""
    return drop_repeated_passages(read(spark, folder, "documents"))


ship_by_value(__name__)
