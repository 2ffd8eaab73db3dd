"""Profiles of columns: the tables behind distribution charts.

Quantiles here are exact (linear interpolation at ``(n - 1) * q``) and
distributed: no task ever holds all values of a column.
``ledgerlens.operators.approx`` has the cheaper bounded-memory sketches.  Bin edges, fences and grids come from
one aggregate row that is broadcast back, never from a collect.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranks import exact_quantiles


def aggregate_row(df: DataFrame, *aggs):
    """Evaluate a fixed set of aggregates over ``df`` and return them as one driver-side row.

    The row has one value per aggregate, whatever the size of ``df``; it is the
    way bin edges, totals and bandwidths become literals of the next step.
    """
    return df.agg(*aggs).first()


def value_counts(df: DataFrame, col: str, count_name: str = "count",
                 share_name: str = "share") -> DataFrame:
    """Rows per non-NULL value of ``col`` and each value's share of them."""
    present = df.filter(F.col(col).isNotNull())
    total = aggregate_row(present, F.count(F.lit(1)))[0]
    counts = present.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    return counts.select(col, count_name, (F.col(count_name) / F.lit(total)).alias(share_name))


def frequency_table(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col`` with NULL as its own row; percent (2 dp) over non-NULL values only."""
    known = aggregate_row(df, F.count(F.col(col)))[0]
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    # 100 * rows / known rounded half up to 2 places, in exact integer arithmetic
    # (a double of e.g. 12.345 may sit just below the half and round down).
    hundredths = F.expr(f"(20000 * `rows` + {int(known)}) div {2 * int(known)}") if known else None
    pct = (F.when(F.col(col).isNotNull(), hundredths / 100.0) if known else F.lit(None))
    return counts.select(col, "rows", pct.cast("double").alias("percent"))


# Quantile levels of a column profile and their output names.
PROFILE_QUANTILES = (0.25, 0.5, 0.75, 0.01, 0.05, 0.95, 0.99)
PROFILE_NAMES = ("q1", "median", "q3", "p1", "p5", "p95", "p99")


def _long(df: DataFrame, cols: Sequence[str], name: str = "column") -> DataFrame:
    """One (name, value) row per input row and column."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("_kv")).select(f"_kv.{name}", "_kv.value")


def _wide_quantiles(long: DataFrame, key: str, qs: Sequence[float], names: Sequence[str]) -> DataFrame:
    q = exact_quantiles(long, "value", qs, [key])
    return q.groupBy(key).agg(*[
        F.max(F.when(F.col("q") == F.lit(float(level)), F.col("value"))).alias(name)
        for level, name in zip(qs, names)])


def column_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Counts, nulls, distinct values, quantiles and moments of each numeric column.

    Skew and kurtosis use central moments with divisor n (kurtosis is excess
    kurtosis); std and variance use divisor n - 1.  Quantiles are exact and
    distributed (``ranks.exact_quantiles``); one pass serves every column.
    """
    long = _long(df, cols)
    v = F.col("value")
    moments = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(v.isNull()).alias("nulls"),
        F.count_distinct(v).alias("distinct"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.var_samp(v).alias("variance"),
        F.skewness(v).alias("skew"), F.kurtosis(v).alias("kurtosis"))
    quantiles = _wide_quantiles(long, "column", PROFILE_QUANTILES, PROFILE_NAMES)
    out = moments.join(quantiles, "column", "left")
    return out.select(
        "column", "rows", "nulls", (100.0 * F.col("nulls") / F.col("rows")).alias("null_pct"),
        "distinct", "min", "q1", "median", "q3", "max", "mean", "std", "variance", "skew",
        "kurtosis", "p1", "p5", "p95", "p99")


def _bin_edges(stats: DataFrame, bins: int) -> DataFrame:
    """``_lo`` / ``_width`` per group from ``_min`` / ``_max``; equal bounds widen to +-0.5."""
    equal = F.col("_min") == F.col("_max")
    lo = F.when(equal, F.col("_min") - 0.5).otherwise(F.col("_min"))
    hi = F.when(equal, F.col("_max") + 0.5).otherwise(F.col("_max"))
    return stats.withColumn("_lo", lo).withColumn("_width", (hi - lo) / bins)


def histogram(df: DataFrame, col: str, bins: int = 25, group_cols: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram of ``col`` from its minimum to its maximum.

    Bin b covers [lower, upper); the last bin also holds the maximum.  Every
    bin appears, empty or not.  With ``group_cols`` each group gets its own
    edges (one row per group, joined on the group key).
    """
    groups = list(group_cols)
    values = df.filter(F.col(col).isNotNull()).select(*groups, F.col(col).cast("double").alias("_v"))
    raw = F.floor((F.col("_v") - F.col("_lo")) / F.col("_width")).cast("int") + 1
    clamp = F.least(F.greatest(raw, F.lit(1)), F.lit(bins)).alias("bin")
    if groups:
        stats = values.groupBy(*groups).agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"),
                                            F.count(F.lit(1)).alias("_n"))
        edges = _bin_edges(stats, bins)
        counted = values.join(edges.select(*groups, "_lo", "_width"), groups) \
            .select(*groups, clamp).groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("rows"))
        grid = edges.select(*groups, "_lo", "_width", "_n",
                            F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    else:
        row = aggregate_row(values, F.min("_v"), F.max("_v"), F.count(F.lit(1)))
        vmin, vmax, n = row
        if n == 0:
            vmin = vmax = 0.0
        lo, hi = (vmin - 0.5, vmax + 0.5) if vmin == vmax else (vmin, vmax)
        width = (hi - lo) / bins
        counted = values.select((F.least(F.greatest(
            F.floor((F.col("_v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(1)),
            F.lit(bins))).alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
        grid = df.sparkSession.range(1, bins + 1).select(
            F.col("id").cast("int").alias("bin"), F.lit(lo).alias("_lo"),
            F.lit(width).alias("_width"), F.lit(n).cast("long").alias("_n"))
    full = grid.join(counted, [*groups, "bin"], "left")
    return full.select(
        *groups, "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_width")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_width")).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.col("_n"), F.col("_width"))


def class_histogram(df: DataFrame, col: str, class_col: str, bins: int = 40) -> DataFrame:
    """Density histogram of ``col`` per class, each class with its own edges."""
    h = histogram(df, col, bins, [class_col])
    return h.select(class_col, "bin", "lower", "upper",
                    (F.col("rows") / (F.col("_n") * F.col("_width"))).alias("density"))


def box_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean, quartiles, 1.5-IQR whiskers and outlier count of each column.

    The per-feature fences are one row per feature, joined back by feature.
    """
    long = _long(df, cols, "feature").filter(F.col("value").isNotNull())
    stats = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"))
    quartiles = _wide_quantiles(long, "feature", (0.25, 0.5, 0.75), ("q1", "median", "q3"))
    fences = stats.join(quartiles, "feature")
    fences = fences.withColumn("_iqr", F.col("q3") - F.col("q1")) \
        .withColumn("_lo_fence", F.col("q1") - 1.5 * F.col("_iqr")) \
        .withColumn("_hi_fence", F.col("q3") + 1.5 * F.col("_iqr"))
    whiskers = long.join(fences.select("feature", "_lo_fence", "_hi_fence"), "feature") \
        .groupBy("feature").agg(
            F.min(F.when(F.col("value") >= F.col("_lo_fence"), F.col("value"))).alias("lower_whisker"),
            F.max(F.when(F.col("value") <= F.col("_hi_fence"), F.col("value"))).alias("upper_whisker"))
    counted = long.join(whiskers, "feature").groupBy("feature").agg(
        F.count_if((F.col("value") < F.col("lower_whisker"))
                   | (F.col("value") > F.col("upper_whisker"))).alias("outliers"))
    return fences.join(whiskers, "feature").join(counted, "feature").select(
        "feature", "n", "mean", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def density_curve(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``col`` on an even grid, Scott's bandwidth (s * n^-1/5).

    The grid has a fixed number of points, so each value adds its kernel to
    every point and the sums are partial aggregates keyed by grid point.
    """
    values = df.filter(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("_v"))
    n, s, vmin, vmax = aggregate_row(values, F.count(F.lit(1)), F.stddev_samp("_v"),
                                     F.min("_v"), F.max("_v"))
    spark = df.sparkSession
    if not n or s is None or s == 0:
        return spark.createDataFrame([], "point int, x double, density double")
    h = s * n ** -0.2
    start, step = vmin - 3 * h, (vmax - vmin + 6 * h) / (points - 1)
    grid = F.array(*[F.lit(start + i * step) for i in range(points)])
    kernels = values.select(F.posexplode(F.transform(
        grid, lambda x: F.exp(-F.pow((x - F.col("_v")) / F.lit(h), 2) / 2))).alias("_i", "_k"))
    summed = kernels.groupBy("_i").agg(F.sum("_k").alias("_sum"))
    norm = n * h * math.sqrt(2 * math.pi)
    return summed.select(
        (F.col("_i") + 1).cast("int").alias("point"),
        (F.lit(start) + F.col("_i") * F.lit(step)).alias("x"),
        (F.col("_sum") / F.lit(norm)).alias("density"))


def pivot_mean(df: DataFrame, column_col: str, row_col: str, value_col: str,
               levels: Sequence) -> DataFrame:
    """Mean of ``value_col``: one row per ``row_col`` value, one column per level of ``column_col``."""
    return df.groupBy(row_col).pivot(column_col, list(levels)).agg(F.avg(value_col))


def pivot_sum(df: DataFrame, column_col: str, row_col: str, value_col: str,
              levels: Sequence) -> DataFrame:
    """Sum of ``value_col`` per row value and column level; an empty cell stays NULL."""
    return df.groupBy(row_col).pivot(column_col, list(levels)).agg(F.sum(value_col))


def contingency(df: DataFrame, row_col: str, col_col: str, row_levels: Sequence,
                col_levels: Sequence, count_name: str = "count") -> DataFrame:
    """Counts per (row level, column level) pair, zero cells included."""
    counts = df.groupBy(row_col, col_col).agg(F.count(F.lit(1)).alias(count_name))
    cells = [(r, c) for r in row_levels for c in col_levels]
    grid = df.sparkSession.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(r).alias(row_col), F.lit(c).alias(col_col)) for r, c in cells])).alias("_c")
    ).select(f"_c.{row_col}", f"_c.{col_col}")
    return grid.join(counts, [row_col, col_col], "left").select(
        row_col, col_col, F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name))


def cluster_summary(df: DataFrame, cluster_col: str, cols: Sequence[str]) -> DataFrame:
    """Size, non-NULL count, mean and sample variance of each column per cluster."""
    long = df.select(cluster_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("_kv")).select(cluster_col, "_kv.feature", "_kv.value")
    return long.groupBy(cluster_col, "feature").agg(
        F.count(F.lit(1)).alias("size"), F.count("value").alias("n"),
        F.avg("value").alias("mean"), F.var_samp("value").alias("variance"))
