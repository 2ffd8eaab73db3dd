"""Many L2-penalised logistic regressions fitted together by Newton's method.

Cross-validating C means fitting (folds x grid) models that differ only in
their penalty and in which fold they leave out.  Instead of one MLlib fit per
model (each a dozen or more Spark jobs), every Newton step here is one
distributed pass: each partition computes, in NumPy, the gradient, Hessian
and loss of *all* models over its rows; the partial sums are added on the
executors; the driver receives (models x features^2) numbers, whatever the
number of rows, and solves one small linear system per model.

Model m minimises  sum_i w_m(i) * logloss_i + |beta|^2 / (2 C_m)  over the rows
not in its left-out fold (intercept unpenalised), with w_m(i) the balanced
class weight computed from model m's own training rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ship_by_value

ship_by_value(__name__)

_MAX_STEPS = 50
_TOL = 1e-12


def _partials(state_ref, cols: Sequence[str], label: str, fold: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        beta, left_out, class_w = state_ref.value
        m, p = beta.shape
        g = np.zeros((m, p))
        h = np.zeros((m, p, p))
        loss = np.zeros(m)
        for batch in batches:
            if batch.empty:
                continue
            x = np.hstack([np.ones((len(batch), 1)), batch[list(cols)].to_numpy(np.float64)])
            y = batch[label].to_numpy(np.float64)
            k = batch[fold].to_numpy(np.int64)
            z = x @ beta.T
            prob = 1.0 / (1.0 + np.exp(-z))
            w = class_w[:, y.astype(np.int64)].T * (k[:, None] != left_out[None, :])
            g += ((prob - y[:, None]) * w).T @ x
            h += np.einsum("rm,ri,rj->mij", w * prob * (1 - prob), x, x)
            loss += (w * (np.logaddexp(0.0, z) - y[:, None] * z)).sum(axis=0)
        values = np.concatenate([g.ravel(), h.ravel(), loss])
        yield pd.DataFrame({"_i": np.arange(len(values), dtype=np.int64), "_v": values})
    return run


def fit_logistic_grid(data: DataFrame, cols: Sequence[str], label: str, fold: str,
                      models: Sequence[tuple[float, int]]) -> np.ndarray:
    """Coefficients (intercept first) of each ``(C, left-out fold)`` model.

    ``data`` holds complete rows with a 0/1 ``label`` and an integer ``fold``;
    use a fold value absent from the data to train a model on every row.
    """
    spark = data.sparkSession
    rows = data.select(*[F.col(c).cast("double") for c in cols], F.col(label).cast("int"),
                       F.col(fold).cast("int")).cache()
    counts = {(r[0], r[1]): r[2] for r in rows.groupBy(fold, label).count().collect()}
    m, p = len(models), len(cols) + 1
    left_out = np.array([k for _, k in models], dtype=np.int64)
    class_w = np.zeros((m, 2))
    for j, (_, k) in enumerate(models):
        n_c = [sum(v for (f, c), v in counts.items() if f != k and c == cls) for cls in (0, 1)]
        n = sum(n_c)
        present = [c for c in (0, 1) if n_c[c] > 0]
        for cls in present:
            class_w[j, cls] = n / (len(present) * n_c[cls])
    penalty = np.array([1.0 / c for c, _ in models])
    reg = np.eye(p)
    reg[0, 0] = 0.0

    def evaluate(beta: np.ndarray):
        ref = spark.sparkContext.broadcast((beta, left_out, class_w))
        parts = rows.mapInPandas(_partials(ref, cols, label, fold), "_i long, _v double")
        sums = dict((r[0], r[1]) for r in parts.groupBy("_i").agg(F.sum("_v")).collect())
        ref.unpersist()
        flat = np.array([sums.get(i, 0.0) for i in range(m * p + m * p * p + m)])
        g = flat[: m * p].reshape(m, p)
        h = flat[m * p: m * p + m * p * p].reshape(m, p, p)
        loss = flat[m * p + m * p * p:]
        loss = loss + 0.5 * penalty * (beta[:, 1:] ** 2).sum(axis=1)
        g = g + penalty[:, None] * (beta @ reg)
        h = h + penalty[:, None, None] * reg[None, :, :]
        return g, h, loss

    beta = np.zeros((m, p))
    g, h, loss = evaluate(beta)
    active = np.ones(m, dtype=bool)
    for _ in range(_MAX_STEPS):
        step = np.stack([np.linalg.lstsq(h[j], g[j], rcond=None)[0] for j in range(m)])
        # Newton decrement: the predicted loss reduction of a full step.
        decrement = 0.5 * np.einsum("mi,mi->m", g, step)
        active &= decrement > _TOL * (1.0 + np.abs(loss))
        if not active.any():
            break
        step[~active] = 0.0
        scale = np.ones(m)
        for _ in range(30):
            trial = beta - scale[:, None] * step
            g2, h2, loss2 = evaluate(trial)
            # Sums come back in any order, so equal losses may differ by rounding.
            worse = loss2 > loss + 1e-9 * (1.0 + np.abs(loss))
            if not worse.any():
                break
            scale = np.where(worse, scale / 2, scale)
        beta, g, h, loss = trial, g2, h2, loss2
    rows.unpersist()
    return beta


def probability_column(beta: np.ndarray, cols: Sequence[str]):
    """P(label 1) for one model's coefficients, as a built-in column expression."""
    z = F.lit(float(beta[0]))
    for c, b in zip(cols, beta[1:]):
        z = z + F.col(c).cast("double") * F.lit(float(b))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
