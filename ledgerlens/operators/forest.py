"""A random forest whose trees are grown and asked on the executors.

Each task grows a few trees, level by level, on bootstrap samples of the training
rows.  The trees stay in a written table, and blocks of them score blocks of rows.
Neither a tree nor a row reaches the driver.  A task holds the features of all
training rows: about 60 MB for a million rows with seven features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.full_tree import Tree
from ledgerlens.session import checkpoint_dir, ship_by_value

BLOCK_TREES = 5        # trees that one task grows, or asks
SCORED_ROWS = 100_000  # rows that one task scores with a block of trees, on average
NODES = ("feature", "threshold", "left", "right", "share")


def _best_splits(node: np.ndarray, code: np.ndarray, weight: np.ndarray, paid: np.ndarray,
                 total: np.ndarray, total_paid: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each node with a split: its number, the smallest Gini impurity, and the codes on both sides of the cut.

    ``node`` ascends, and ``code`` is the rank of each row's value in the feature that its node tries.
    """
    order = np.argsort(node * (int(code.max()) + 1) + code, kind="stable")
    code = code[order]
    size, good = np.cumsum(weight[order]), np.cumsum(paid[order])
    cut = np.flatnonzero((node[1:] == node[:-1]) & (code[1:] != code[:-1]))
    at = node[cut]
    n, p = size[cut] - (np.cumsum(total) - total)[at], good[cut] - (np.cumsum(total_paid) - total_paid)[at]
    rest, rest_p = total[at] - n, total_paid[at] - p
    impurity = p * (n - p) / n + rest_p * (rest - rest_p) / rest
    nodes, first, count = np.unique(at, return_index=True, return_counts=True)
    if not len(nodes):
        return nodes, impurity, nodes, nodes
    least = np.minimum.reduceat(impurity, first)
    hits = np.flatnonzero(impurity == np.repeat(least, count))
    chosen = cut[hits[np.unique(at[hits], return_index=True)[1]]]
    return nodes, least, code[chosen], code[chosen + 1]


def grow_random(x: np.ndarray, y: np.ndarray, weight: np.ndarray, tried: int, depth: int, rng: np.random.Generator) -> Tree:
    """Grow a tree on rows that count ``weight`` times, until its leaves are pure or ``depth`` splits deep.

    Each node takes the best split by Gini impurity among ``tried`` random features, of
    those that differ within it.
    """
    values, codes = zip(*(np.unique(column, return_inverse=True) for column in x.T))
    codes, levels = np.stack(codes, axis=1), []
    rows, begun = np.flatnonzero(weight), 0
    node = np.zeros(len(rows), np.int64)
    while len(rows):
        order = np.argsort(node, kind="stable")
        rows, node = rows[order], node[order]
        n, paid = (np.bincount(node, weights=w[rows]) for w in (weight, weight * y))
        level = {"feature": np.full(len(n), -1), "threshold": np.zeros(len(n)), "left": np.zeros(len(n), np.int64),
                 "right": np.zeros(len(n), np.int64), "share": paid / n}
        levels.append(level)
        begun += len(n)
        starts = np.searchsorted(node, np.arange(len(n)))
        differs = np.minimum.reduceat(codes[rows], starts) < np.maximum.reduceat(codes[rows], starts)
        open_ = (paid > 0) & (paid < n) & differs.any(axis=1) & (len(levels) <= depth)
        rows = rows[open_[node]]
        if not len(rows):
            break
        node = (np.cumsum(open_) - 1)[node[open_[node]]]
        differs, n, paid, parents = differs[open_], n[open_], paid[open_], np.flatnonzero(open_)
        choice = np.argsort(np.where(differs, rng.random(differs.shape), 2), axis=1)[:, :tried]
        best, feature, low, high = np.full(len(n), np.inf), *np.zeros((3, len(n)), np.int64)
        for column in choice.T:
            found, impurity, below, above = _best_splits(
                node, codes[rows, column[node]], weight[rows], (weight * y)[rows], n, paid)
            better = impurity < best[found] if len(found) else np.empty(0, bool)
            at = found[better]
            best[at], feature[at], low[at], high[at] = impurity[better], column[at], below[better], above[better]
        bounds = [np.array([values[f][c] for f, c in zip(feature, side)]) for side in (low, high)]
        middle = bounds[0] / 2 + bounds[1] / 2
        level["feature"][parents] = feature
        level["threshold"][parents] = np.where((bounds[0] <= middle) & (middle < bounds[1]), middle, bounds[0])
        level["left"][parents] = begun + 2 * np.arange(len(n))
        level["right"][parents] = level["left"][parents] + 1
        node = 2 * node + (codes[rows, feature[node]] > low[node])
    tree = Tree()
    for name in NODES if levels else ():
        setattr(tree, name, np.concatenate([level[name] for level in levels]))
    return tree


def fit_forest(train: DataFrame, cols: Sequence[str], label: str = "status", trees: int = 500, tried: int = 1,
               max_depth: int = 30, seed: int = 42) -> Callable[[DataFrame], DataFrame]:
    """Grow ``trees`` trees on rows with all features; returns a scorer that adds ``p_paid``.

    p_paid is the mean, over the trees, of the share of status 1 in the row's leaf.
    Rows to score that lack a feature are left out.
    """
    cols, blocks = list(cols), -(-trees // BLOCK_TREES)
    checkpoint_dir(train.sparkSession)
    x = F.array(*[F.col(c).cast("double") + 0.0 for c in cols])
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    rows = train.na.drop(subset=[*cols, label]).select(x.alias("x"), F.col(label).cast("double").alias("y")).checkpoint()

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(part.column("block").to_numpy(), part.column("y").to_numpy(),
                  part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)) for part in batches if part.num_rows]
        block, y, x = map(np.concatenate, zip(*parts)) if parts else (np.empty(0),) * 3
        for own in np.unique(block).tolist():
            # In one order, so that a sample does not depend on how the rows arrived.
            order = np.lexsort((y[block == own], *x[block == own].T))
            mine, labels = x[block == own][order], y[block == own][order]
            for number in range(own * BLOCK_TREES, min(trees, (own + 1) * BLOCK_TREES)):
                rng = np.random.default_rng([seed, number])
                sample = np.bincount(rng.integers(0, len(labels), len(labels)), minlength=len(labels)).astype(np.float64)
                tree = grow_random(mine, labels, sample, tried, max_depth, rng)
                yield pa.RecordBatch.from_pydict({"block": pa.array([own], pa.int32()), **{
                    name: pa.array([getattr(tree, name)]) for name in NODES}})

    forest = rows.select("x", "y", every_block).repartitionById(blocks, "block").mapInArrow(
        grown, "block int, feature array<long>, threshold array<double>, left array<long>, right array<long>, "
               "share array<double>").checkpoint()

    def score(df: DataFrame) -> DataFrame:
        asked = df.na.drop(subset=cols).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
        parts = max(1, -(-asked.count() // SCORED_ROWS))
        part = F.pmod(F.xxhash64("_row"), F.lit(parts)).cast("int").alias("part")
        dealt = forest.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

        def ask(table: pa.Table, block: pa.Table) -> pa.Table:
            total = np.zeros(table.num_rows)
            if table.num_rows:
                features = table.column("x").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
                for i in range(block.num_rows):
                    tree = Tree()
                    for name in NODES:
                        setattr(tree, name, block.column(name)[i].values.to_numpy())
                    total += tree.share[tree.leaves(features)]
            return pa.table({"_row": table.column("_row"), "total": total, "asked": np.full(len(total), block.num_rows)})

        scores = asked.select("_row", x.alias("x"), part, every_block).groupBy("block", "part").cogroup(
            dealt.groupBy("block", "part")).applyInArrow(ask, "_row long, total double, asked long")
        shares = scores.groupBy("_row").agg((F.sum("total") / F.nullif(F.sum("asked"), F.lit(0))).alias("p_paid"))
        return asked.join(shares, "_row").select(*df.columns, "p_paid")

    return score


ship_by_value(__name__)
