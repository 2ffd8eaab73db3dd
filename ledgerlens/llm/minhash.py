"""Near-duplicate documents: MinHash signatures, banding, exact confirmation, components.

1. Each document's set of word shingles gives ``BANDS * ROWS`` minima under
   universal hash functions, of which one byte each is kept as its signature.
   Documents with equal sets are one class from here on.
2. Classes that agree on all minima of a band meet in a bucket, where their
   signatures are compared; classes that look similar are tied together.
3. Within each tied group the full sets are compared and links confirmed.

Buckets and groups are cut into blocks, and pairs of blocks are compared in
separate tasks, so that no task holds more than two blocks.  A task returns a
spanning forest of the links that it finds, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.tables import ids_and_text, materialise, read, whole_groups
from ledgerlens.llm.words import mixed, shingle_set
from ledgerlens.session import ship_by_value

BANDS, ROWS = 26, 5  # a pair with similarity 0.85 misses every band once in four million, with 0.8 once in 30,000
BLOCK = 512          # members of a bucket or group that are compared together
DOUBT = 0.2          # how far a signature's estimate may lie below the true similarity

_rng = np.random.default_rng(11)
_A = _rng.integers(0, 2 ** 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_B = _rng.integers(0, 2 ** 32, BANDS * ROWS, dtype=np.uint32)


def signature(shingles: np.ndarray) -> bytes:
    """The low byte of each hash function's minimum over the set."""
    minima = np.full(len(_A), np.iinfo(np.uint32).max, np.uint32)
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(keys), 512):
        hashed = np.multiply.outer(_A, keys[start:start + 512])
        hashed += _B[:, None]
        np.minimum(minima, hashed.min(axis=1), out=minima)
    return mixed(minima.astype(np.uint64)).astype(np.uint8).tobytes()


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), words)
                places = np.arange(1, len(found) + 1, dtype=np.uint64)
                sizes.append(len(found))
                digests.append(int((mixed(found) * mixed(found + places)).sum().view(np.int64)) if len(found) else None)
                signatures.append(signature(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()),
                 pa.array(signatures, pa.binary())], names=["doc_id", "n_shingles", "digest", "signature"])
    return run


def _forest(n: int, similar: Iterator[tuple[int, np.ndarray]]) -> np.ndarray:
    """Each member's root after joining ``i`` with every member of ``similar``'s arrays."""
    root = np.arange(n)
    for i, others in similar:
        touched = np.unique(np.append(root[others], root[i]))
        if len(touched) > 1:
            root[np.isin(root, touched)] = touched[0]
    return root


def _links(ids: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    moved = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], names=["a", "b"])


def _groups(table: pa.Table) -> Iterator[tuple[int, int]]:
    """Where each block of two or more rows starts and ends."""
    keys = table.column("block").to_numpy()
    cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    for start, end in zip(cuts, np.append(cuts[1:], len(keys))):
        if end - start > 1:
            yield start, end


def _alike(least: float):
    """Tie together members of a bucket whose signatures agree in at least ``least`` of their places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            ids = table.column("doc_id").to_numpy()
            signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
            need = least * signatures.shape[1]
            root = np.arange(len(ids))
            for start, end in _groups(table):
                own = signatures[start:end]
                similar = ((i, i + 1 + np.flatnonzero((own[i + 1:] == own[i]).sum(axis=1) >= need))
                           for i in range(len(own) - 1))
                root[start:end] = start + _forest(len(own), similar)
            yield _links(ids, root)
    return run


def _confirmed(words: int, percent: int):
    """Link members of a group whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            ids = table.column("doc_id").to_numpy()
            root = np.arange(len(ids))
            for start, end in _groups(table):
                sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")[start:end]]
                size = np.array([len(x) for x in sets])
                starts = np.append(0, np.cumsum(size)[:-1])
                names, places = np.unique(np.concatenate(sets), return_inverse=True)
                mark = np.zeros(len(names), bool)

                def similar(size=size, starts=starts, places=places, mark=mark):
                    for i in range(len(size) - 1):
                        own = places[starts[i]:starts[i] + size[i]]
                        mark[own] = True
                        later = starts[i + 1]
                        shared = np.add.reduceat(mark[places[later:]], starts[i + 1:] - later, dtype=np.int64)
                        mark[own] = False
                        union = size[i] + size[i + 1:] - shared
                        yield i, i + 1 + np.flatnonzero(100 * shared >= percent * union)

                root[start:end] = start + _forest(len(sets), similar())
            yield _links(ids, root)
    return run


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """Repeat members so that any two of a group meet in a block of bounded size.

    Groups of one fall out.  Adds ``block``, the key to gather by.
    """
    sizes = materialise(members.groupBy(group).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1"), "group-sizes")
    parts = F.ceil(F.col("__n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id", F.lit(3)), parts).cast("int")
    return (members.join(sizes, group).withColumn("__parts", parts).withColumn("__own", own)
            .withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__parts") - 1)))
            .withColumn("block", F.xxhash64(group, F.least("__own", "__other"), F.greatest("__own", "__other")))
            .drop("__n", "__parts", "__own", "__other", group))


def _compared(rows: DataFrame, compare) -> DataFrame:
    return (rows.repartition("block").sortWithinPartitions("block", "doc_id")
            .mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 85) -> DataFrame:
    """Class documents by the links between similar sets of word shingles.

    Two documents are linked if 100 * |intersection| >= percent * |union| of
    their sets.  Returns doc_id, n_shingles, component_id (the smallest doc_id
    reachable by links, itself included) and kept (it is its own component_id).
    NULL, empty and blank texts have no shingles and link with nothing; texts of
    fewer than ``words`` words are one shingle and link with equal ones.
    """
    texts = ids_and_text(docs)
    sketches = materialise(
        texts.mapInArrow(_sketch(words), "doc_id long, n_shingles long, digest long, signature binary"), "sketches")
    sets = sketches.where("digest is not null")
    classes = materialise(sets.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first_id"),
                                                    F.first("signature").alias("signature")), "set-classes")
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 1 + i * ROWS, ROWS)) for i in range(BANDS)])
    keys = classes.select(F.col("first_id").alias("doc_id"), F.explode(bands).alias("band"))
    shared = _in_blocks(keys, "band").join(classes.select(F.col("first_id").alias("doc_id"), "signature"), "doc_id")
    ties = connected_components(_compared(shared, _alike(percent / 100 - DOUBT)))
    members = materialise(_in_blocks(ties.withColumnRenamed("node", "doc_id"), "component_id"), "group-blocks")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(x.as_py(), words).tobytes() for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.large_binary())],
                                             names=["doc_id", "shingles"])

    tied = texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    full = tied.mapInArrow(full_sets, "doc_id long, shingles binary").join(members, "doc_id")
    found = connected_components(_compared(full, _confirmed(words, percent)))
    classes = materialise(classes.join(found, classes["first_id"] == found["node"], "left")
                          .select("digest", "n_shingles", F.coalesce("component_id", "first_id").alias("component_id")),
                          "set-components")
    return (sketches.select("doc_id", "digest", "n_shingles").join(classes, ["digest", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the whole corpus."""
    return near_duplicates(read(spark, folder, "documents"))


ship_by_value(__name__)
