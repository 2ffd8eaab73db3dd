"""Correlations and significance tests of features against repayment.

All moments come from one pass of built-in aggregates; correlations use
pairwise-complete rows and guard constant columns with ``try_divide`` (a
plain division by a zero spread raises under ANSI mode).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.distributions import chi2_upper_udf, t_two_sided_udf
from ledgerlens.operators.profile import contingency
from ledgerlens.operators.ranks import grouped_average_rank


def pearson_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``(x, y, n, r)`` per pair: Pearson r over the rows where both are non-NULL.

    Rows are unpivoted to one (pair, x, y) row per pair, so one small grouped
    aggregate (partial on the map side) serves every pair.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col(x).cast("double").alias("vx"),
                 F.col(y).cast("double").alias("vy"))
        for i, (x, y) in enumerate(pairs)])).alias("_p")).select("_p.*")
    long = long.filter(F.col("vx").isNotNull() & F.col("vy").isNotNull())
    stats = long.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_samp("vx", "vy"),
                     F.stddev_samp("vx") * F.stddev_samp("vy")).alias("r"))
    names = df.sparkSession.createDataFrame(
        [(i, x, y) for i, (x, y) in enumerate(pairs)], "pair int, x string, y string")
    return names.join(stats, "pair", "left").select(
        "x", "y", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "r")


def pearson_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every ordered pair of ``cols``, the diagonal included."""
    return pearson_pairs(df, [(x, y) for x in cols for y in cols])


def target_correlation(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """``(feature, n, r)``: each column against ``target``."""
    pairs = pearson_pairs(df, [(c, target) for c in cols])
    return pairs.select(F.col("x").alias("feature"), "n", "r")


def spearman_matrix(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """``(x, y, n, rho)`` for each pair with x before y in ``cols``.

    For each pair, both columns are ranked over that pair's complete rows
    (ties share their mean rank) and rho is the Pearson r of the ranks.  The
    ranks are distributed (see ``ranks``), one group per pair and side.
    """
    pairs = [(x, y) for i, x in enumerate(cols) for y in cols[i + 1:]]
    long = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(p).alias("pair"), F.col(x).cast("double").alias("vx"),
                 F.col(y).cast("double").alias("vy"))
        for p, (x, y) in enumerate(pairs)])).alias("_p")).select(key, "_p.*")
    long = long.filter(F.col("vx").isNotNull() & F.col("vy").isNotNull())
    # Both sides of every pair ranked in one distributed numbering pass.
    sides = long.select("pair", key, F.lit(0).alias("side"), F.col("vx").alias("v")).unionByName(
        long.select("pair", key, F.lit(1).alias("side"), F.col("vy").alias("v")))
    ranks = grouped_average_rank(sides, ["pair", "side"], "v", [key], "r")
    ranked = ranks.groupBy("pair", key).agg(
        F.max(F.when(F.col("side") == 0, F.col("r"))).alias("rx"),
        F.max(F.when(F.col("side") == 1, F.col("r"))).alias("ry"))
    stats = ranked.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_samp("rx", "ry"), F.stddev_samp("rx") * F.stddev_samp("ry")).alias("rho"))
    names = df.sparkSession.createDataFrame(
        [(p, x, y) for p, (x, y) in enumerate(pairs)], "pair int, x string, y string")
    out = names.join(stats, "pair", "left")
    return out.select("x", "y", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "rho")


def extreme_correlations(pairs: DataFrame, cols: Sequence[str], value: str = "rho",
                         top: int = 5) -> DataFrame:
    """The ``top`` highest and lowest correlations; ties break by column order of x, then y.

    Values are compared rounded to 12 decimal places, so correlations that are
    equal up to floating-point noise count as ties.
    """
    from pyspark.sql import Window
    order = F.create_map(*[F.lit(v) for i, c in enumerate(cols) for v in (c, i)])
    ranked = pairs.filter(F.col(value).isNotNull()).withColumn("_xi", order[F.col("x")]) \
        .withColumn("_yi", order[F.col("y")]).withColumn("_v", F.round(F.col(value), 12))

    def side(name: str, ascending: bool) -> DataFrame:
        by = F.asc("_v") if ascending else F.desc("_v")
        chosen = ranked.orderBy(by, "_xi", "_yi").limit(top)
        # At most ``top`` rows: the window runs over a bounded table.
        w = Window.orderBy(by, "_xi", "_yi")
        return chosen.select(F.lit(name).alias("side"), F.row_number().over(w).cast("int").alias("rank"),
                             "x", "y", value)

    return side("top", False).unionByName(side("bottom", True))


def pearson_test(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """``(feature, n, r, p_value)``: Pearson r of each column with ``target`` and its two-sided p."""
    pairs = target_correlation(df, cols, target)
    r = F.when(F.col("n") >= 3, F.col("r"))
    dof = F.col("n") - 2
    t = F.when(F.abs(r) < 1, r * F.sqrt(dof / (1 - r * r)))
    p = F.when(r.isNull(), F.lit(None).cast("double")) \
        .when(F.abs(r) >= 1, F.lit(0.0)) \
        .otherwise(t_two_sided_udf(t, dof.cast("double")))
    return pairs.select("feature", "n", r.alias("r"), p.alias("p_value"))


def chi_square_test(df: DataFrame, row_col: str, col_col: str, row_levels: Sequence,
                    col_levels: Sequence, yates: bool = True) -> DataFrame:
    """Chi-square test of independence over the full level grid (zero cells included).

    With one degree of freedom each |O - E| is reduced by 0.5 (not below 0),
    Yates' continuity correction.
    """
    from pyspark.sql import Window
    # The grid has len(row_levels) * len(col_levels) cells whatever the data
    # size, so its margins are windows over a bounded table.
    cells = contingency(df, row_col, col_col, row_levels, col_levels, "_o")
    dof = (len(row_levels) - 1) * (len(col_levels) - 1)
    grid = cells.select(
        "*", F.sum("_o").over(Window.partitionBy(row_col)).alias("_rt"),
        F.sum("_o").over(Window.partitionBy(col_col)).alias("_ct"),
        F.sum("_o").over(Window.partitionBy()).alias("_n"))
    e = F.col("_rt") * F.col("_ct") / F.col("_n")
    dev = F.abs(F.col("_o") - e)
    if yates and dof == 1:
        dev = F.greatest(dev - 0.5, F.lit(0.0))
    contrib = F.try_divide(dev * dev, e)
    stat = grid.agg(F.sum(contrib).alias("statistic"),
                    F.min(F.least(F.col("_rt"), F.col("_ct"))).alias("_min_total"))
    valid = F.col("_min_total") > 0
    return stat.select(
        F.lit(row_col).alias("feature"),
        F.when(valid, F.col("statistic")).alias("statistic"),
        F.lit(dof).cast("int").alias("dof"),
        F.when(valid, chi2_upper_udf(F.col("statistic"), F.lit(float(dof)))).alias("p_value"))


def _independent(rows: DataFrame, cols: Sequence[str]) -> bool:
    """Whether no column is constant or a linear combination of the others."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[:i + 1]]
    shared = rows.agg(*[F.corr(F.col(a).cast("double"), F.col(b).cast("double")) for a, b in pairs]).first()
    if any(r is None or math.isnan(r) for r in shared):
        return False
    matrix = np.eye(len(cols))
    for (a, b), r in zip(pairs, shared):
        matrix[cols.index(a), cols.index(b)] = matrix[cols.index(b), cols.index(a)] = r
    return bool(np.linalg.eigvalsh(matrix)[0] > 1e-10)


def ols_significance(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Least squares of ``target`` on ``cols`` plus intercept: estimate, std error, t and p per term.

    MLlib's normal-equation solver aggregates the Gram matrix on the
    executors; only the (p x p) system is solved on the driver.
    """
    spark = df.sparkSession
    rows = df.na.drop(subset=[*cols, target])
    terms = ["intercept", *cols]
    schema = "term string, estimate double, std_error double, t_value double, p_value double"
    n = rows.count()
    empty = [(t, None, None, None, None) for t in terms]
    if n <= len(terms) or not _independent(rows, cols):
        return spark.createDataFrame(empty, schema)
    data = VectorAssembler(inputCols=list(cols), outputCol="_x").transform(
        rows.select(*[F.col(c).cast("double") for c in cols], F.col(target).cast("double")))
    model = LinearRegression(featuresCol="_x", labelCol=target, solver="normal",
                             regParam=0.0, fitIntercept=True, standardization=False).fit(data)
    summary = model.summary
    est = [model.intercept, *model.coefficients.toArray().tolist()]
    se, tv, pv = (list(summary.coefficientStandardErrors), list(summary.tValues),
                  list(summary.pValues))
    # MLlib lists the intercept last.
    se, tv, pv = se[-1:] + se[:-1], tv[-1:] + tv[:-1], pv[-1:] + pv[:-1]
    out = [(t, float(e), float(s), float(tt), float(p))
           for t, e, s, tt, p in zip(terms, est, se, tv, pv)]
    return spark.createDataFrame(out, schema)


def rank_auc(df: DataFrame, group_cols: Sequence[str], score: str, label: str,
             key: str) -> DataFrame:
    """AUC of ``score`` for ``label`` = 1 per group, from mean ranks (ties count half).

    AUC = (sum of positive ranks - n1 (n1 + 1) / 2) / (n1 * n0); NULL when a
    class is absent.
    """
    ranked = grouped_average_rank(df.select(*group_cols, key, score, label), list(group_cols),
                                  score, [key], "_rank")
    pos = F.col(label) == 1
    stats = ranked.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pos).cast("double").alias("_n1"),
        F.count_if(~pos).cast("double").alias("_n0"),
        F.sum(F.when(pos, F.col("_rank"))).alias("_r1"))
    auc = F.try_divide(F.col("_r1") - F.col("_n1") * (F.col("_n1") + 1) / 2,
                       F.col("_n1") * F.col("_n0"))
    return stats.select(*group_cols, "n", auc.alias("auc"))


def feature_auc(df: DataFrame, cols: Sequence[str], label: str, key: str) -> DataFrame:
    """``(feature, n, auc)``: each feature on its own as a score for ``label``."""
    long = df.select(key, label, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("_f")).select(key, label, "_f.*").filter(F.col("value").isNotNull())
    aucs = rank_auc(long, ["feature"], "value", label, key)
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    return names.join(aucs, "feature", "left").select(
        "feature", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "auc")
