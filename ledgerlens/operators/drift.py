"""How far the distributions of two groups of rows lie apart, feature by feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranks import global_running_sum


def feature_drift(df: DataFrame, features: Sequence[str], first: str) -> DataFrame:
    """Counts, means and the largest gap between two groups' distributions, for each feature.

    ``first`` is a boolean column that tells the groups apart.  The gap is the
    largest difference, over all values x, between the groups' shares of rows with
    a value up to x (the Kolmogorov-Smirnov distance).  It comes from running counts
    over the distinct values, so no feature is sorted in one task.  NULL values are
    left out; an empty group has no mean and no distance.
    """
    long = df.select(F.col(first).alias("_first"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value")) for name in features])).alias("_f"))
    values = long.select("_first", "_f.*").filter("value IS NOT NULL").groupBy("feature", "value").agg(
        F.count_if(F.col("_first")).alias("a"), F.count_if(~F.col("_first")).alias("b"))
    running = global_running_sum(values, ["feature", "value"], ["a", "b"])

    def mean(n: str):
        return F.try_divide(F.sum(F.col("value") * F.col(n)), F.sum(n))

    # Running counts go on from one feature to the next: each starts at its lowest.
    groups = running.groupBy("feature").agg(
        F.sum("a").alias("n_a"), F.sum("b").alias("n_b"), mean("a").alias("mean_a"), mean("b").alias("mean_b"),
        F.min(F.col("cum_a") - F.col("a")).alias("before_a"), F.min(F.col("cum_b") - F.col("b")).alias("before_b"))
    gap = F.abs(F.try_divide(F.col("cum_a") - F.col("before_a"), "n_a") - F.try_divide(F.col("cum_b") - F.col("before_b"), "n_b"))
    widest = running.join(groups, "feature").groupBy("feature").agg(F.max(gap).alias("distance"))
    names = df.sparkSession.createDataFrame([(name,) for name in features], "feature string")
    none = F.lit(0).cast("long")
    return names.join(groups, "feature", "left").join(widest, "feature", "left").select(
        "feature", F.coalesce("n_a", none).alias("n_first"), F.coalesce("n_b", none).alias("n_second"),
        F.col("mean_a").alias("mean_first"), F.col("mean_b").alias("mean_second"), "distance")
