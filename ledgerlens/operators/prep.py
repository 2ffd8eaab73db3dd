"""Model preparation: splits, folds, class balance and feature scaling.

Random choices are hashes of a seed and the row key, so a row's side, fold or
selection depends on nothing but the seed and its own key: the same result
whatever the partitioning, row order or retries after a lost executor.
Fitted bounds are a fixed number of values per feature, taken with one
aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranks import group_row_number

_TWO_POW_63 = 9.223372036854775807e18


def uniform_hash(seed: int, key: str | Column) -> Column:
    """A number in [0, 1) from a seed and a key, the same on every run."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(seed), k).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return h.cast("double") / F.lit(_TWO_POW_63)


def holdout_split(df: DataFrame, key: str = "loan_id", seed: int = 42,
                  test_fraction: float = 0.2, out: str = "split") -> DataFrame:
    """Add ``out`` = 'test' for about ``test_fraction`` of rows, else 'train' (unstratified)."""
    side = F.when(uniform_hash(seed, key) < test_fraction, "test").otherwise("train")
    return df.withColumn(out, side)


def stratified_folds(df: DataFrame, label: str = "status", key: str = "loan_id",
                     seed: int = 0, folds: int = 5, out: str = "fold") -> DataFrame:
    """Deal each class's rows round-robin over ``folds`` folds in seeded hash order.

    Per class, fold sizes differ by at most one.
    """
    ordered = df.withColumn("_ll_u", uniform_hash(seed, key))
    numbered = group_row_number(ordered, [label], ["_ll_u", key], "_ll_pos")
    return numbered.withColumn(out, ((F.col("_ll_pos") - 1) % folds).cast("int")) \
        .drop("_ll_u", "_ll_pos")


def undersample(df: DataFrame, label: str = "status", key: str = "loan_id", seed: int = 0,
                majority=1, minority=0) -> DataFrame:
    """All minority rows plus as many majority rows, chosen without replacement by seeded hash."""
    keep = df.filter(F.col(label) == minority).count()
    ordered = df.filter(F.col(label) == majority).withColumn("_ll_u", uniform_hash(seed, key))
    numbered = group_row_number(ordered, [label], ["_ll_u", key], "_ll_pos")
    chosen = numbered.filter(F.col("_ll_pos") <= keep).drop("_ll_u", "_ll_pos")
    return df.filter(F.col(label) == minority).unionByName(chosen)


def balanced_weights(df: DataFrame, label: str = "status", out: str = "weight") -> DataFrame:
    """``out`` = n / (classes * n_class): every class carries the same total weight.

    The class-count table has one row per class, so it is broadcast.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n_c"))
    totals = counts.agg(F.sum("_n_c").alias("_n"), F.count(F.lit(1)).alias("_k")).first()
    weights = counts.select(label, (F.lit(float(totals["_n"])) /
                                    (F.lit(float(totals["_k"])) * F.col("_n_c"))).alias(out))
    return df.join(F.broadcast(weights), label)


def fit_minmax(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Minimum and maximum of each column's non-NULL training values."""
    row = train.agg(*[F.min(c).cast("double").alias(f"lo_{c}") for c in cols],
                    *[F.max(c).cast("double").alias(f"hi_{c}") for c in cols]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def apply_minmax(df: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - lo) / (hi - lo), 0 when hi = lo; NULL stays NULL; no clipping."""
    exprs = {}
    for c, (lo, hi) in bounds.items():
        x = F.col(c).cast("double")
        if lo is None or hi is None:
            exprs[c] = F.lit(None).cast("double")
        elif hi == lo:
            exprs[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            exprs[c] = (x - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(exprs)


def fit_standard(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column's non-NULL training values."""
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def apply_standard(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - m) / sd, or x - m when sd = 0; NULL stays NULL."""
    exprs = {}
    for c, (m, sd) in stats.items():
        x = F.col(c).cast("double")
        if m is None:
            exprs[c] = F.lit(None).cast("double")
        elif not sd:
            exprs[c] = x - F.lit(m)
        else:
            exprs[c] = (x - F.lit(m)) / F.lit(sd)
    return df.withColumns(exprs)
