"""Bounded-memory sketches for ledger-scale dashboards.

Both run as one partial aggregate: each task keeps a fixed-size sketch
(a quantile summary, a HyperLogLog++ register set) per group, and only
sketches are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import yymmdd_to_date

# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(column, q, value)``: an actual value whose rank is within n / accuracy of q * n."""
    row = df.agg(*[F.percentile_approx(F.col(c), [float(q) for q in qs], accuracy).alias(c)
                   for c in cols])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(float(q)).alias("q"),
                 F.col(c)[i].cast("double").alias("value"))
        for c in cols for i, q in enumerate(qs)])).alias("_q")).select("_q.*")


def approx_distinct_per_month(df: DataFrame, date_col: str, key: str, out: str,
                              rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct ``key`` per calendar month of a yymmdd ``date_col``."""
    day = yymmdd_to_date(date_col)
    return df.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.approx_count_distinct(key, rsd).alias(out)).filter(F.col("year").isNotNull())
