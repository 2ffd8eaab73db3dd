"""Hard negatives for contrastive training: near an anchor, yet of another label.

Vectors are dealt over blocks that hold them column by column.  Every anchor scans
every block twice: for its best positives, then for the negatives in the window of
scores that each positive opens.  Only a few rows leave a block for each anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import materialise, read
from ledgerlens.llm.vertical_scan import best_in_windows
from ledgerlens.session import ship_by_value

BLOCK_VALUES = 8_000_000  # numbers in a block, on average: 64 MB
QUERY_ROWS = 2048         # anchors that scan a block in one task, on average


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Whole numbers as doubles where all sums stay exact, else as Python's own integers."""
    values = vectors.combine_chunks()
    flat = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
    largest = int(np.abs(flat.astype(np.float64)).max(initial=0)) + 1
    return flat.astype(np.float64 if largest ** 2 * flat.shape[1] < 2 ** 52 else object)


def _pack(table: pa.Table) -> pa.Table:
    table = table.sort_by("vec_id")
    return pa.table({"block": table.column("block")[:1], "dims": table.column("dims")[:1],
                     "ids": [table.column("vec_id").to_pylist()], "labels": [table.column("label").to_pylist()],
                     "columns": [np.stack(table.column("vector").to_numpy()).T.tobytes()]})


def _searcher(share: tuple[int, int] | None, most: int):
    """A function that scans one block for one group of anchors.

    Without a ``share`` it seeks rows of the anchor's label, else rows of other labels
    that score within that share, in percent, of each of the anchor's ``scores``.
    """

    def search(index: pa.Table, anchors: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if index.num_rows and anchors.num_rows:
            ids = index.column("ids")[0].values.to_numpy()
            labels = index.column("labels")[0].values.to_numpy()
            raw = np.frombuffer(index.column("columns")[0].as_py(), np.int64).reshape(-1, len(ids))
            queries = _matrix(anchors.column("vector"))
            widest = max(int(np.abs(raw.astype(np.float64)).max(initial=0)), int(np.abs(queries).max(initial=0))) + 1
            kind = np.float64 if widest ** 2 * len(raw) < 2 ** 52 else object
            columns, queries = raw.astype(kind), queries.astype(kind)
            low, high = columns.min(axis=1), columns.max(axis=1)
            same = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}
            none = np.empty(0, np.int64)
            for row, query in zip(anchors.select(["anchor", "label", "scores"]).to_pylist(), queries):
                own = same.get(row["label"], none)
                if share:
                    rows = np.delete(np.arange(len(ids)), own)
                    windows = [(-(-share[0] * s // 100), share[1] * s // 100) for s in row["scores"]]
                else:
                    rows, windows = own[ids[own] != row["anchor"]], [(-np.inf, np.inf)]
                rows, scores = best_in_windows(columns, low, high, query, windows, most, rows)
                order = np.lexsort((ids[rows], -scores.astype(np.int64)))
                for place, (lowest, highest) in enumerate(windows):
                    fit = order[(scores[order] >= lowest) & (scores[order] <= highest)][:most]
                    out += [(row["anchor"], place, int(ids[rows[i]]), int(scores[i])) for i in fit]
        return pa.Table.from_pylist([dict(zip(("anchor", "place", "vec_id", "score"), r)) for r in out],
                                    pa.schema([(n, pa.int64()) for n in ("anchor", "place", "vec_id", "score")]))

    return search


def _best(found: DataFrame, most: int) -> DataFrame:
    """The best ``most`` of each anchor's place over all blocks, numbered from 1."""
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   share: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score within ``share`` percent of it.

    ``vectors`` has vec_id, label and vector (whole numbers); a score is the inner
    product with the anchor, ties go to the smaller vec_id.  An anchor's positives are
    its best other rows of the same label.  Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.  Rows with a NULL in any of the
    three columns or in the vector take no part; of rows that share a vec_id one stays,
    that with the smallest label and vector; only vectors of equal length are compared.
    Scores must fit in 64 bits.
    """
    given = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                           F.col("vector").cast("array<long>").alias("vector"), is_anchor.alias("asks"))
    whole = given.where("vec_id is not null and label is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
    single = whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("vec_id", "row.*")
    rows = materialise(single.withColumn("dims", F.size("vector")), "labelled-vectors")
    size = rows.agg(F.count(F.lit(1)), F.max("dims"), F.count_if("asks")).first()
    blocks = max(8, -(-size[0] * (size[1] or 0) // BLOCK_VALUES))
    groups = max(1, -(-size[2] // QUERY_ROWS))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    index = materialise(dealt.groupBy("dims", "block").applyInArrow(
        _pack, "block int, dims int, ids array<long>, labels array<long>, columns binary"), "vector-columns")
    spread = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def search(anchors: DataFrame, within: tuple[int, int] | None, most: int) -> DataFrame:
        asking = (anchors.withColumn("part", F.pmod(F.xxhash64("anchor", F.lit(1)), F.lit(groups)).cast("int"))
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
        found = (spread.groupBy("dims", "block", "part").cogroup(asking.groupBy("dims", "block", "part"))
                 .applyInArrow(_searcher(within, most), "anchor long, place long, vec_id long, score long"))
        return _best(found, most)

    anchors = rows.where("asks").select(F.col("vec_id").alias("anchor"), "label", "vector", "dims")
    near = materialise(search(anchors.withColumn("scores", F.array().cast("array<long>")), None, positives), "positives")
    scores = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("scores"))
    far = search(anchors.join(scores.select("anchor", "scores.score"), "anchor").withColumnRenamed("score", "scores"), share, negatives)
    named = near.select("anchor", (F.col("rank") - 1).cast("long").alias("place"), F.col("vec_id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return far.join(named, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int"),
        F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mined_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, from vectors in steps of 1/256.

    Every seventh row counts under the next of the ten labels, as noise in the labels.
    """
    rows = read(spark, folder, "embeddings").select("vec_id", "label", F.col("embedding").cast("array<double>").alias("x"))
    finite = ~F.exists("x", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = rows.where(finite).select("vec_id", label.alias("label"), F.transform("x", lambda x: F.floor(x * 256)).alias("vector"))
    return hard_negatives(steps, F.col("vec_id") % 50 == 0)


ship_by_value(__name__)
