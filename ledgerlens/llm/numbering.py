"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group: str, key: list[str], name: str, buckets: int = 1024) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, without gaps.

    The rows of a group are spread over ``buckets`` by a hash of ``key``,
    numbered in each bucket and shifted by the sizes of the buckets before, so a
    group that holds most of the table is still numbered by many tasks.  ``df``
    is read twice: pass a written table or one that is cheap to make.
    """
    dealt = df.withColumn("__bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))
    sizes = dealt.groupBy(group, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(group, "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__shift"))
    own = Window.partitionBy(group, "__bucket").orderBy(*key)
    return (dealt.withColumn("__row", F.row_number().over(own))
            .join(shifts, [group, "__bucket"])
            .withColumn(name, (F.col("__shift") + F.col("__row") - 1).cast("long"))
            .drop("__bucket", "__row", "__shift"))
