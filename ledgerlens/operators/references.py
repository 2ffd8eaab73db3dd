"""Rows whose references lead nowhere."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_broken_references(child: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``broken``: the columns of ``child`` whose value its parent doesn't hold, NULL included.

    ``parents`` maps a column of ``child`` to a one-column table of known values.  Only
    the distinct values are looked up there; the rows then meet the few unknown ones,
    which is a broadcast unless many are unknown, so a large child isn't shuffled.
    """
    rows = child
    for column, known in parents.items():
        key = known.columns[0]
        unknown = (child.select(F.col(column).alias("_value")).distinct()
                   .join(known.select(F.col(key).alias("_known")).distinct(), F.col("_value") == F.col("_known"), "left_anti")
                   .withColumn(f"_broken_{column}", F.lit(column)))
        rows = rows.join(unknown, F.col(column).eqNullSafe(F.col("_value")), "left").drop("_value")
    flags = [f"_broken_{column}" for column in parents]
    return rows.withColumn("broken", F.array_compact(F.array(*flags))).drop(*flags)
