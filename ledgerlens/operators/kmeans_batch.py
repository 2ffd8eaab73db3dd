"""Many k-means runs (different k and seeds) advanced together by Lloyd's algorithm.

Best-of-n k-means and elbow curves need dozens of runs on the same points.
Every Lloyd step here is one distributed pass for all unfinished runs: each
partition assigns its points to the nearest centre of every run (NumPy) and
emits per-run, per-cluster counts, coordinate sums and squared distances;
the driver receives (runs x k x dims) numbers and moves the centres.  A run
stops when its centres no longer move (beyond rounding), i.e. its assignment is
stable: every point then sits in the cluster of its nearest centre and every centre
is the mean of its points.  That always happens, since each step lowers the cost and
there are finitely many assignments.  Starting centres come from k-means++ seeding
over all points, one pass per centre for all runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ship_by_value

ship_by_value(__name__)

def _step(state_ref, cols: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = state_ref.value
        acc = {}
        for batch in batches:
            if batch.empty:
                continue
            x = batch[list(cols)].to_numpy(np.float64)
            for r, centres in runs.items():
                d2 = np.zeros((len(x), len(centres)))
                for f in range(x.shape[1]):
                    diff = x[:, f, None] - centres[None, :, f]
                    d2 += diff * diff
                label = np.argmin(d2, axis=1)
                best = d2[np.arange(len(x)), label]
                k = len(centres)
                counts = np.bincount(label, minlength=k).astype(np.float64)
                sse = np.bincount(label, weights=best, minlength=k)
                sums = np.stack([np.bincount(label, weights=x[:, f], minlength=k)
                                 for f in range(x.shape[1])], axis=1)
                if r in acc:
                    acc[r][0] += counts
                    acc[r][1] += sse
                    acc[r][2] += sums
                else:
                    acc[r] = [counts, sse, sums]
        rows = []
        for r, (counts, sse, sums) in acc.items():
            for c in range(len(counts)):
                rows.append((r, c, counts[c], sse[c], *sums[c]))
        yield pd.DataFrame(rows, columns=["_run", "_c", "_n", "_sse",
                                          *[f"_s{f}" for f in range(len(cols))]])
    return run


def _waits(keys: np.ndarray, seed: int, draw: int) -> np.ndarray:
    """Exponentially distributed numbers that depend on the key, the seed and the draw alone."""
    x = keys.astype(np.uint64) + np.uint64((seed * 1_000_003 + draw + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return -np.log(((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2 ** 53)


def _draw(chosen_ref, cols: Sequence[str], draw: int):
    """For each run, the point of a partition that wins the next draw.

    The smallest wait divided by a weight belongs to each point with a probability
    in proportion to its weight: the squared distance to the nearest centre so far.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, keys = batch[list(cols)].to_numpy(np.float64), batch["_key"].to_numpy(np.int64)
            rows = []
            for r, (seed, centres) in chosen_ref.value.items() if len(x) else ():
                weight = np.min([((x - c) ** 2).sum(axis=1) for c in centres], axis=0) if centres else np.ones(len(x))
                wait = np.full(len(x), np.inf)
                np.divide(_waits(keys, seed, draw), weight, out=wait, where=weight > 0)
                best = int(wait.argmin())
                if np.isfinite(wait[best]):
                    rows.append((r, wait[best], x[best].tolist()))
            yield pd.DataFrame(rows, columns=["_run", "_wait", "_x"])
    return run


def _starts(rows: DataFrame, cols: Sequence[str], settings: Sequence[tuple[int, int]]) -> list[np.ndarray]:
    """Up to k distinct points for each ``(k, seed)``, fewer if there are no more."""
    chosen: list[list[np.ndarray]] = [[] for _ in settings]
    for draw in range(max((k for k, _ in settings), default=0)):
        ref = rows.sparkSession.sparkContext.broadcast(
            {r: (seed, chosen[r]) for r, (k, seed) in enumerate(settings) if k > draw})
        won = rows.mapInPandas(_draw(ref, cols, draw), "_run long, _wait double, _x array<double>").groupBy("_run").agg(
            F.min(F.struct("_wait", "_x")).alias("_best")).collect()
        ref.unpersist()
        for r in won:
            chosen[r["_run"]].append(np.array(r["_best"]["_x"]))
    return [np.array(c).reshape(len(c), len(cols)) for c in chosen]


def lloyd_runs(points: DataFrame, cols: Sequence[str], settings: Sequence[tuple[int, int]],
               key: str = "loan_id") -> list[dict]:
    """One result per ``(k, seed)``: ``centres``, ``sizes`` and ``cost`` (within-cluster SSE)."""
    spark = points.sparkSession
    cols = list(cols)
    rows = points.na.drop(subset=cols).select(
        F.col(key).cast("long").alias("_key"), *[F.col(c).cast("double") for c in cols]).cache()
    centres = _starts(rows, cols, settings)
    sizes = [np.zeros(len(c)) for c in centres]
    costs = [np.inf] * len(centres)
    active = {run for run, found in enumerate(centres) if len(found)}
    schema = "_run long, _c long, _n double, _sse double, " + ", ".join(
        f"_s{f} double" for f in range(len(cols)))
    while active:
        ref = spark.sparkContext.broadcast({r: centres[r] for r in active})
        stats = rows.mapInPandas(_step(ref, cols), schema).groupBy("_run", "_c").agg(
            F.sum("_n").alias("n"), F.sum("_sse").alias("sse"),
            *[F.sum(f"_s{f}").alias(f"s{f}") for f in range(len(cols))]).collect()
        ref.unpersist()
        per_run = {}
        for r in stats:
            per_run.setdefault(r["_run"], []).append(r)
        for run in list(active):
            k = len(centres[run])
            n = np.zeros(k)
            sse = np.zeros(k)
            sums = np.zeros((k, len(cols)))
            for r in per_run.get(run, []):
                n[r["_c"]] = r["n"]
                sse[r["_c"]] = r["sse"]
                sums[r["_c"]] = [r[f"s{f}"] for f in range(len(cols))]
            moved = centres[run].copy()
            filled = n > 0
            moved[filled] = sums[filled] / n[filled, None]
            sizes[run], costs[run] = n, float(sse.sum())
            if np.allclose(moved, centres[run], rtol=1e-12, atol=1e-12):
                active.discard(run)
            centres[run] = moved
    rows.unpersist()
    return [{"k": k, "seed": s, "centres": centres[i], "sizes": sizes[i], "cost": costs[i]}
            for i, (k, s) in enumerate(settings)]


def assign(points: DataFrame, cols: Sequence[str], centres: np.ndarray, out: str = "cluster"):
    """Add ``out`` = 1 + index of the nearest centre (first on ties), as built-in expressions."""
    dists = []
    for i, c in enumerate(centres):
        d = F.lit(0.0)
        for f, col in enumerate(cols):
            diff = F.col(col).cast("double") - F.lit(float(c[f]))
            d = d + diff * diff
        dists.append(F.struct(d.alias("d"), F.lit(i + 1).alias("i")))
    return points.withColumn(out, F.array_min(F.array(*dists))["i"])
