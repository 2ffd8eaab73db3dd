"""k nearest neighbours by Euclidean distance, ties broken by the smaller key.

Some reference rows, about as many as the square root of all, serve as centres,
and each reference row belongs to the cell of its nearest centre.  A query row
first searches the cells nearest to it.  The approximate search ends there.  The
exact search goes on to every cell that could still hold a row as near as the k-th
best so far: by the triangle inequality, those whose centre is no farther than
that distance plus the cell's radius.

Cells with many rows are cut into tiles by a hash, so every group that is compared
has a bounded size.  No pair of rows is materialised as a row, and only the centres
and one line per cell reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir, ship_by_value

ship_by_value(__name__)

# Rows of a tile, on average; a group compares two tiles.
TILE_ROWS = 4096
# Rows compared with another tile, or with all centres, at once.
CHUNK_ROWS = 512
# Cells that each query row searches first.
PROBES = 8

_FOUND = "_q long, _ref long, _d2 double, _label long"


def squared_distances(q_mat: np.ndarray, r_mat: np.ndarray) -> np.ndarray:
    """(queries x references) squared Euclidean distances, one feature at a time."""
    d2 = np.zeros((q_mat.shape[0], r_mat.shape[0]))
    for f in range(q_mat.shape[1]):
        diff = q_mat[:, f, None] - r_mat[None, :, f]
        d2 += diff * diff
    return d2


def chunks(rows: pd.DataFrame, size: int = CHUNK_ROWS) -> Iterator[pd.DataFrame]:
    """``rows`` in pieces of at most ``size``."""
    for start in range(0, len(rows), size):
        yield rows.iloc[start:start + size]


def tile(tiles: int | Column, seed: int = 3, key: str = "_key") -> Column:
    """The tile (0 .. tiles - 1) of a row, by a hash of its key."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), tiles).cast("int")


def _top_k(q: np.ndarray, keys: np.ndarray, dist: np.ndarray, labels: np.ndarray, k: int):
    """Keep the k best (dist, key) per query index ``q``."""
    order = np.lexsort((keys, dist, q))
    q, keys, dist, labels = q[order], keys[order], dist[order], labels[order]
    starts = np.r_[0, np.flatnonzero(np.diff(q)) + 1]
    counts = np.diff(np.r_[starts, len(q)])
    pos = np.arange(len(q)) - np.repeat(starts, counts)
    keep = pos < k
    return q[keep], keys[keep], dist[keep], labels[keep]


def _in_cells(centres: np.ndarray, cols: Sequence[str], probes: int):
    """Repeat each row for its ``probes`` nearest cells; ``_off`` is the distance to the centre."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (part for batch in batches for part in chunks(batch)):
            d2 = squared_distances(part[list(cols)].to_numpy(np.float64), centres)
            near = np.argsort(d2, axis=1, kind="stable")[:, :probes]
            rows = part.loc[part.index.repeat(probes)].copy()
            rows["_cell"] = near.ravel().astype(np.int32)
            rows["_off"] = np.sqrt(np.take_along_axis(d2, near, 1)).ravel()
            yield rows
    return run


def _in_other_cells(centres: np.ndarray, radius: np.ndarray, cols: Sequence[str], probes: int):
    """Repeat each row for the cells beyond its nearest that reach within its distance ``_bound``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (part for batch in batches for part in chunks(batch)):
            d2 = squared_distances(part[list(cols)].to_numpy(np.float64), centres)
            # The margin covers rounding, so that ties at the bound are searched too.
            reach = (part["_bound"].to_numpy()[:, None] + radius) * (1 + 1e-9)
            wanted = np.sqrt(d2) <= reach
            np.put_along_axis(wanted, np.argsort(d2, axis=1, kind="stable")[:, :probes], False, 1)
            row, cell = np.nonzero(wanted)
            rows = part.iloc[row].copy()
            rows["_cell"] = cell.astype(np.int32)
            yield rows.drop(columns="_bound")
    return run


def _tile_top_k(k: int, cols: Sequence[str]):
    def run(ref: pd.DataFrame, qry: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
        r_mat, r_keys = ref[list(cols)].to_numpy(np.float64), ref["_key"].to_numpy(np.int64)
        labels, kk = ref["_label"].to_numpy(np.int64), min(k, len(ref))
        for part in chunks(qry) if kk else ():
            d2 = squared_distances(part[list(cols)].to_numpy(np.float64), r_mat)
            kth = np.partition(d2, kk - 1, axis=1)[:, kk - 1]
            qi, ri = np.nonzero(d2 <= kth[:, None])
            q, r, d, lab = _top_k(qi, r_keys[ri], d2[qi, ri], labels[ri], kk)
            found.append((part["_key"].to_numpy(np.int64)[q], r, d, lab))
        return pd.DataFrame(dict(zip(("_q", "_ref", "_d2", "_label"), map(np.concatenate, zip(*found)))))
    return run


def _searched(probed: DataFrame, ref_cells: DataFrame, cols: Sequence[str], k: int) -> DataFrame:
    """The k best rows of each (query row, tile) that meet in a cell."""
    sizes = ref_cells.groupBy("_cell").agg(F.count(F.lit(1)).alias("_nr")).join(
        probed.groupBy("_cell").agg(F.count(F.lit(1)).alias("_nq")), "_cell")
    tiles = sizes.select("_cell", F.ceil(F.col("_nr") / TILE_ROWS).cast("int").alias("_tr"),
                         F.ceil(F.col("_nq") / TILE_ROWS).cast("int").alias("_tq"))
    ref_side = ref_cells.join(tiles, "_cell").withColumn("_rt", tile(F.col("_tr"))) \
        .withColumn("_qt", F.explode(F.sequence(F.lit(0), F.col("_tq") - 1)))
    qry_side = probed.join(tiles, "_cell").withColumn("_qt", tile(F.col("_tq"))) \
        .withColumn("_rt", F.explode(F.sequence(F.lit(0), F.col("_tr") - 1)))
    group = ["_cell", "_rt", "_qt"]
    return ref_side.select(*group, "_key", "_label", *cols).groupBy(*group).cogroup(
        qry_side.select(*group, "_key", *cols).groupBy(*group)).applyInPandas(_tile_top_k(k, cols), _FOUND)


def _search(queries: DataFrame, reference: DataFrame, cols: Sequence[str], k: int, key: str, label: Column,
            cells: int | None, probes: int, exact: bool) -> DataFrame:
    checkpoint_dir(queries.sparkSession)
    features = [F.col(c).cast("double").alias(c) for c in cols]
    names = ", ".join(f"{c} double" for c in cols)
    # Both sides are read several times, and recomputed aggregates could differ in the last bit.
    ref = reference.na.drop(subset=cols).select(
        F.col(key).cast("long").alias("_key"), label.cast("long").alias("_label"), *features).checkpoint()
    qry = queries.na.drop(subset=cols).select(F.col(key).cast("long").alias("_key"), *features).checkpoint()
    cells = cells or max(1, round(ref.count() ** 0.5))
    rows = ref.orderBy(F.xxhash64(F.lit(7), "_key"), "_key").limit(cells).select(*cols).collect()
    centres = np.array(rows, np.float64).reshape(len(rows), len(cols))
    probes = min(probes, len(centres))
    ref_cells = ref.mapInPandas(_in_cells(centres, cols, 1),
                                f"_key long, _label long, {names}, _cell int, _off double").checkpoint()
    probed = qry.mapInPandas(_in_cells(centres, cols, probes), f"_key long, {names}, _cell int, _off double")
    best = Window.partitionBy("_q").orderBy("_d2", "_ref")
    found = _searched(probed, ref_cells, cols, k).withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k)
    if probes < len(centres):
        found = found.checkpoint()
        radius = np.full(len(centres), -np.inf)  # cells without a row reach nowhere
        for cell, off in ref_cells.groupBy("_cell").agg(F.max("_off")).collect():
            radius[cell] = off
        kth = found.where(F.col("_r") == k).select(F.col("_q").alias("_key"), F.sqrt("_d2").alias("_bound"))
        open_ = qry.join(kth, "_key", "left").withColumn("_bound", F.coalesce("_bound", F.lit(float("inf"))))
        if not exact:  # only rows that found fewer than k neighbours go on
            open_ = open_.where(F.col("_bound") == float("inf"))
        further = open_.mapInPandas(_in_other_cells(centres, radius, cols, probes), f"_key long, {names}, _cell int")
        found = (found.drop("_r").unionByName(_searched(further, ref_cells, cols, k))
                 .withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k))
    merged = found.groupBy("_q").agg(F.sort_array(F.collect_list(F.struct("_r", "_ref", "_d2", "_label"))).alias("_nn"))
    return merged.select(
        F.col("_q").alias(key),
        F.transform("_nn", lambda s: s["_ref"]).alias("neighbours"),
        F.transform("_nn", lambda s: F.sqrt(s["_d2"])).alias("distances"),
        F.transform("_nn", lambda s: s["_label"]).alias("labels"))


def nearest_neighbours(queries: DataFrame, reference: DataFrame, cols: Sequence[str], k: int,
                       key: str = "loan_id", label: str = "status") -> DataFrame:
    """``(key, neighbours, distances, labels)``: each query row's k nearest reference rows, exactly.

    Arrays are nearest first.  Rows with a NULL feature take no part.
    """
    return _search(queries, reference, list(cols), k, key, F.col(label), None, PROBES, exact=True)


def approx_nearest_neighbours(queries: DataFrame, reference: DataFrame, cols: Sequence[str], k: int,
                              key: str = "loan_id", cells: int | None = None,
                              probes: int = PROBES) -> DataFrame:
    """``(key, neighbours, distances)``: approximate k nearest reference rows per query row.

    Each query row is compared with the rows of its ``probes`` nearest cells only.
    Distances returned are exact for the ids returned; query rows that find fewer
    than k candidates there are answered exactly.
    """
    return _search(queries, reference, list(cols), k, key, F.lit(0), cells, probes, exact=False).drop("labels")


def vote_share(labels_col: str = "labels", k: int | None = None):
    """Share of label 1 among the first ``k`` neighbours (all when ``k`` is None)."""
    arr = F.col(labels_col) if k is None else F.slice(F.col(labels_col), 1, k)
    total = F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return total.cast("double") / F.size(arr)


def knn_scores(queries: DataFrame, reference: DataFrame, cols: Sequence[str], k: int,
               key: str = "loan_id", label: str = "status") -> DataFrame:
    """Each query row with ``p_paid`` = share of status 1 among its k nearest reference rows."""
    nn = nearest_neighbours(queries, reference, cols, k, key, label)
    return queries.join(nn.select(key, vote_share().alias("p_paid")), key, "left")
