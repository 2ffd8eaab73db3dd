"""Near-duplicate embeddings through a small-world graph for each shard.

Equal vectors are one class.  The classes are dealt over shards; each shard builds
a graph, and every class searches the graphs of all shards.  The search beam of a
shard is widened until an audit against brute force finds almost all links, and
for single queries until the beam reaches past the last link.  Links are confirmed
by their cosine in double precision.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.minhash import _forest
from ledgerlens.llm.small_world import SmallWorld
from ledgerlens.llm.tables import materialise, read
from ledgerlens.session import ship_by_value

SHARDS, SHARD_ROWS = 8, 65_536   # shards at least; vectors in a shard at most, on average
SHARD_BYTES = 1 << 28            # numbers of a shard, in double precision, on average
QUERY_ROWS = 32_768              # queries that search a shard in one task, on average
QUERY_BYTES = 1 << 26            # their numbers, in double precision, on average
PIECE_BYTES = 1 << 20            # a shard travels in rows of this size
AUDITED, RECALL = 512, 0.99      # queries of an audit, and the share of links that it must find


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    values = table.column(name).combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def to_pieces(**arrays: np.ndarray) -> list[bytes]:
    """Named arrays as one file, cut into pieces that are small enough for rows."""
    out = io.BytesIO()
    np.savez(out, **arrays)
    data = out.getbuffer()
    return [bytes(data[at:at + PIECE_BYTES]) for at in range(0, len(data), PIECE_BYTES)]


def from_pieces(pieces: pa.Table) -> dict[str, np.ndarray]:
    """The arrays of ``to_pieces``, from rows with ``piece`` (its number) and ``data`` in any order."""
    data = pieces.sort_by("piece").column("data")
    with np.load(io.BytesIO(b"".join(part.as_buffer() for part in data))) as file:
        return dict(file)


def linked(graph: SmallWorld, queries: np.ndarray, least: float, beam: int):
    """For each query, its number and the nodes with a cosine of about ``least`` or more.

    A query whose whole beam is that close searches again with a wider one; if
    that would hold a good part of the shard, the query's links are a large group
    and the shard is scanned for them instead.
    """
    waiting, slack, widened = np.arange(len(queries)), least - 1e-5, False
    beam = min(beam, len(graph.vectors))
    while len(waiting):
        again = []
        for at in range(0, len(waiting), 512):
            part = waiting[at:at + 512]
            if widened and beam * 8 > len(graph.vectors):
                for i, near in zip(part, queries[part] @ graph.vectors.T):
                    yield i, np.flatnonzero(near >= slack)
                continue
            ids, near = graph.search(queries[part], beam)
            full = near[:, -1] >= slack
            again.append(part[full])
            for i, own, close in zip(part[~full], ids[~full], near[~full]):
                yield i, own[close >= slack]
        waiting, beam = np.concatenate(again) if again else waiting[:0], beam * 4
        widened = True


def audited_beam(graph: SmallWorld, least: float) -> int:
    """The narrowest beam of 32, 64, ... that finds enough of the links of planted queries.

    Each query is one of the shard's vectors, turned away until it barely links.
    Queries count by the inverse of their links, so that a large group of near
    copies, which is easily found, can't hide that small ones are missed.
    """
    sample = graph.vectors[:: max(1, len(graph.vectors) // AUDITED)]
    aside = np.random.default_rng(3).normal(size=sample.shape)
    aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    cosine = min(1.0, least + 1e-4)
    queries = (cosine * sample + np.sqrt(1 - cosine ** 2) * aside).astype(np.float32)
    parts = [queries[at:at + 128] for at in range(0, len(queries), 128)]
    expected = np.concatenate([(part @ graph.vectors.T >= least - 1e-5).sum(axis=1) for part in parts])
    weights = 1 / np.maximum(expected, 1)
    beam = 32
    while beam < len(graph.vectors):
        found = np.zeros(len(queries))
        for n, part in enumerate(parts):
            for i, near in linked(graph, part, least, beam):
                found[128 * n + i] = len(near)
        if np.average(np.minimum(found * weights, 1), weights=weights) >= RECALL:
            break
        beam *= 2
    return beam


def similar_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Class vectors by links between those with a cosine of ``least`` or more.

    ``vectors`` has vec_id and embedding.  Returns vec_id, n_links (other vectors
    linked directly), component_id (the smallest vec_id reachable) and kept (it is
    its own component_id).  Vectors that are NULL, empty, zero or hold NULL or
    non-finite numbers link with nothing; only vectors of equal length are compared.
    """
    given = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    digest = F.when(usable, F.sha2(F.concat_ws(",", F.transform("embedding", lambda x: (x + 0.0).cast("string"))), 256))
    keyed = materialise(given.select("vec_id", digest.alias("digest"), "embedding"), "vectors")
    classes = (keyed.where("digest is not null").groupBy("digest")
               .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    classes = materialise(classes.join(keyed.select(F.col("vec_id").alias("id"), "embedding"), "id"), "vector-classes")
    n, numbers = classes.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("embedding").cast("long")), F.lit(0))).first()
    shards = max(SHARDS, -(-n // SHARD_ROWS), -(-8 * numbers // SHARD_BYTES))
    blocks = max(1, -(-n // QUERY_ROWS), -(-8 * numbers // QUERY_BYTES))
    base = F.size("embedding").cast("long") * shards
    dealt = classes.select("id", "copies", "embedding", (base + F.pmod(F.xxhash64("id"), F.lit(shards))).alias("shard"))

    def build(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        order = np.random.default_rng(7).permutation(len(ids))
        raw = _matrix(table, "embedding")[order]
        graph = SmallWorld.build(_unit(raw).astype(np.float32))
        single = raw.astype(np.float32)  # half the size, where that loses nothing
        pieces = to_pieces(ids=ids[order], copies=table.column("copies").to_numpy()[order], beam=audited_beam(graph, least),
                           raw=single if (single == raw).all() else raw, **{f"layer{i}": x for i, x in enumerate(graph.layers)})
        return pa.table({"shard": pa.array([table.column("shard")[0].as_py()] * len(pieces), pa.int64()),
                         "piece": pa.array(range(len(pieces)), pa.int32()), "data": pa.array(pieces, pa.binary())})

    graphs = materialise(dealt.groupBy("shard").applyInArrow(build, "shard long, piece int, data binary"), "vector-graphs")
    everywhere = (classes.select("id", "embedding", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block"),
                                 F.explode(F.sequence(base, base + shards - 1)).alias("shard")))

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        if not index.num_rows or not queries.num_rows:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        shard = from_pieces(index)
        members, own, copies = shard["ids"], queries.column("id").to_numpy(), shard["copies"]
        raw = _unit(shard["raw"].astype(np.float64))
        graph = SmallWorld(raw.astype(np.float32), [shard[f"layer{i}"] for i in range(len(shard) - 4)])
        unit = _unit(_matrix(queries, "embedding"))
        counts = np.zeros(len(own), np.int64)

        def confirmed():
            for i, found in linked(graph, unit.astype(np.float32), least, int(shard["beam"])):
                found = found[(raw[found] @ unit[i] >= least) & (members[found] != own[i])]
                counts[i] = copies[found].sum()
                if len(found):
                    yield len(members) + i, found

        root = _forest(len(members) + len(own), confirmed())
        ids = np.concatenate([members, own])
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": np.concatenate([ids[moved], own]),
                         "b": pa.concat_arrays([pa.array(ids[root[moved]]), pa.nulls(len(own), pa.int64())]),
                         "n": np.concatenate([np.zeros(len(moved), np.int64), counts])})

    spread = graphs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = materialise(spread.groupBy("shard", "block").cogroup(everywhere.groupBy("shard", "block"))
                        .applyInArrow(search, "a long, b long, n long"), "vector-links")
    components = connected_components(found.where("b is not null"))
    near = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    named = materialise(classes.select("id", "digest", "copies").join(near, "id", "left")
                        .join(components, F.col("id") == F.col("node"), "left")
                        .select("digest", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                                F.coalesce("component_id", "id").alias("component_id")), "vector-components")
    return (keyed.select("vec_id", "digest").join(named, "digest", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all embeddings."""
    return similar_vectors(read(spark, folder, "embeddings"))


ship_by_value(__name__)
