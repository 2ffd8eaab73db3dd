"""A decision tree grown until its leaves are pure or no split separates their rows.

Nodes with many rows are split by aggregates over the whole table: class counts
per feature value, running sums in value order and the smallest weighted Gini
impurity.  Once a node's rows fit one task, the task grows the rest of that
branch.  Both ways choose the same splits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from ledgerlens.operators.ranks import global_running_sum
from ledgerlens.session import checkpoint_dir, ship_by_value

TASK_ROWS = 200_000   # rows of a node that one task grows on its own
SCORED_ROWS = 500_000  # rows that one task scores with the same branch, on average


class Tree:
    """Nodes as parallel lists; ``feature`` is -1 in a leaf, and rows with x <= threshold go left."""

    def __init__(self) -> None:
        self.feature, self.threshold, self.left, self.right, self.share = [-1], [0.0], [0], [0], [0.0]

    def split(self, node: int, feature: int, threshold: float) -> tuple[int, int]:
        left = len(self.feature)
        self.feature[node], self.threshold[node], self.left[node], self.right[node] = feature, threshold, left, left + 1
        for column, empty in ((self.feature, -1), (self.threshold, 0.0), (self.left, 0), (self.right, 0), (self.share, 0.0)):
            column.extend([empty, empty])
        return left, left + 1

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row of ``x``."""
        feature, threshold, left, right = map(np.array, (self.feature, self.threshold, self.left, self.right))
        at, moving = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(moving := moving[feature[at[moving]] >= 0]):
            node = at[moving]
            at[moving] = np.where(x[moving, feature[node]] <= threshold[node], left[node], right[node])
        return at


def best_split(x: np.ndarray, y: np.ndarray) -> tuple[int, float] | None:
    """Feature and threshold with the smallest weighted Gini impurity; None if all rows are alike.

    The threshold is halfway to the next value.  Ties go to the first feature, then the smallest value.
    """
    order = np.argsort(x, axis=0, kind="stable")
    values, n = np.take_along_axis(x, order, 0), len(y)
    paid, total = np.cumsum(y[order], axis=0)[:-1], int(y.sum())
    count = np.arange(1, n)[:, None]
    impurity = paid * (count - paid) / count + (total - paid) * (n - count - total + paid) / (n - count)
    impurity[values[1:] == values[:-1]] = np.inf
    row = np.argmin(impurity, axis=0)
    feature = int(np.argmin(impurity[row, np.arange(x.shape[1])]))
    at = row[feature]
    if not np.isfinite(impurity[at, feature]):
        return None
    return feature, halfway(float(values[at, feature]), float(values[at + 1, feature]))


def halfway(low: float, high: float) -> float:
    """A threshold from ``low`` up to, but not including, ``high``."""
    middle = low / 2 + high / 2
    return middle if low <= middle < high else low


def grow(x: np.ndarray, y: np.ndarray, depth: int) -> Tree:
    """The whole tree of rows that fit one task, at most ``depth`` splits deep."""
    tree, waiting = Tree(), [(0, np.arange(len(y)), depth)]
    while waiting:
        node, rows, depth = waiting.pop()
        paid = int(y[rows].sum())
        tree.share[node] = paid / len(rows)
        found = best_split(x[rows], y[rows]) if depth and 0 < paid < len(rows) else None
        if found:
            left, right = tree.split(node, *found)
            low = x[rows, found[0]] <= found[1]
            waiting += [(left, rows[low], depth - 1), (right, rows[~low], depth - 1)]
    return tree


def _large_splits(rows: DataFrame, features: int) -> dict[int, tuple[int, float]]:
    """``best_split`` of every node in column ``node``, by aggregates; nodes whose rows are all alike are left out."""
    values = rows.select("node", "y", F.posexplode("x").alias("feature", "value")).groupBy("node", "feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("paid")).checkpoint()
    running = global_running_sum(values, ["node", "feature", "value"], ["n", "paid"]).checkpoint()
    groups = running.groupBy("node", "feature").agg(
        F.min(F.col("cum_n") - F.col("n")).alias("n0"), F.min(F.col("cum_paid") - F.col("paid")).alias("paid0"),
        F.max("cum_n").alias("n1"), F.max("cum_paid").alias("paid1"))
    # One row for each feature of each large node, so the table of groups is small.
    left = running.join(F.broadcast(groups), ["node", "feature"]).where("cum_n < n1").select(
        "node", "feature", "value", (F.col("cum_n") - F.col("n0")).alias("ln"), (F.col("cum_paid") - F.col("paid0")).alias("lp"),
        (F.col("n1") - F.col("cum_n")).alias("rn"), (F.col("paid1") - F.col("cum_paid")).alias("rp"))
    impurity = F.expr("lp * (ln - lp) / ln + rp * (rn - rp) / rn")
    best = left.groupBy("node").agg(F.min(F.struct(impurity.alias("impurity"), "feature", "value")).alias("best")) \
        .select("node", F.col("best.feature").alias("feature"), F.col("best.value").alias("low")).checkpoint()
    above = values.join(F.broadcast(best), ["node", "feature"]).where("value > low")
    return {r["node"]: (r["feature"], halfway(r["low"], r["high"]))
            for r in above.groupBy("node", "feature", "low").agg(F.min("value").alias("high")).collect()}


def _routed(rows: DataFrame, tree: Tree) -> DataFrame:
    """Add ``node``, the leaf of ``tree`` that holds the features ``x``."""
    @F.pandas_udf("long")
    def leaf(x: pd.Series) -> pd.Series:
        return pd.Series(tree.leaves(np.stack(x.to_numpy())) if len(x) else [], dtype="int64")

    return rows.withColumn("node", leaf("x") if len(tree.feature) > 1 else F.lit(0).cast("long"))


def fit_full_tree(train: DataFrame, cols: Sequence[str], label: str = "status", max_depth: int = 30,
                  task_rows: int = TASK_ROWS) -> Callable[[DataFrame], DataFrame]:
    """Grow the tree on rows with all features; returns a scorer that adds ``p_paid``.

    p_paid is the share of status 1 among the training rows of a row's leaf.
    Rows to score that lack a feature are left out.  Without training rows,
    p_paid is NULL.
    """
    cols = list(cols)
    checkpoint_dir(train.sparkSession)
    x = F.array(*[F.col(c).cast("double") + 0.0 for c in cols])
    rows = train.na.drop(subset=[*cols, label]).select(x.alias("x"), F.col(label).cast("long").alias("y")).checkpoint()
    top, depths, settled = Tree(), {0: 0}, set()
    while True:
        routed = _routed(rows, top)
        sizes = {r["node"]: (r["n"], r["paid"]) for r in
                 routed.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("paid")).collect()}
        settled |= {node for node, (n, paid) in sizes.items()
                    if n > task_rows and (paid in (0, n) or depths[node] == max_depth)}
        large = [node for node, (n, _) in sizes.items() if n > task_rows and node not in settled]
        if not large:
            break
        splits = _large_splits(routed.where(F.col("node").isin(large)), len(cols))
        settled |= set(large) - set(splits)
        for node, (feature, threshold) in splits.items():
            for child in top.split(node, feature, threshold):
                depths[child] = depths[node] + 1
    for node in settled:
        top.share[node] = sizes[node][1] / sizes[node][0]

    def branch(table: pa.Table) -> pa.Table:
        node = table.column("node")[0].as_py()
        features = table.column("x").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        tree = grow(features, table.column("y").to_numpy(), max_depth - depths[node])
        return pa.table({"node": [node], **{name: pa.array([getattr(tree, name)]) for name in fields}})

    fields = ("feature", "threshold", "left", "right", "share")
    small = routed.where(~F.col("node").isin(list(settled))) if settled else routed
    branches = small.groupBy("node").applyInArrow(
        branch, "node long, feature array<long>, threshold array<double>, left array<long>, right array<long>, "
                "share array<double>").checkpoint()

    def score(df: DataFrame) -> DataFrame:
        names, out = df.columns, StructType(df.schema.fields[:]).add("p_paid", DoubleType())
        asked = _routed(df.na.drop(subset=cols).withColumn("x", x), top)
        parts = max(1, -(-asked.count() // SCORED_ROWS))
        asked = asked.withColumn("part", F.pmod(F.xxhash64("x", F.rand(1)), F.lit(parts)))
        dealt = branches.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

        def look_up(table: pa.Table, grown: pa.Table) -> pa.Table:
            if not table.num_rows:
                return table.select(names).append_column("p_paid", pa.array([], pa.float64()))
            tree = Tree()
            if grown.num_rows:
                for name in fields:
                    setattr(tree, name, grown.column(name)[0].values.to_numpy())
                features = table.column("x").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
                shares = pa.array(np.array(tree.share)[tree.leaves(features)])
            else:
                node = table.column("node")[0].as_py()
                shares = pa.array([top.share[node] if node in settled else None] * table.num_rows, pa.float64())
            return table.select(names).append_column("p_paid", shares)

        return asked.groupBy("node", "part").cogroup(dealt.groupBy("node", "part")).applyInArrow(look_up, out)

    return score


ship_by_value(__name__)
