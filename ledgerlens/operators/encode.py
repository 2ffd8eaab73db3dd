"""Categorical encodings and column typing.

Category levels are given, so that the output columns never depend on the rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def _slug(level: str) -> str:
    return re.sub(r"\W+", "_", level.strip()).strip("_")


def one_hot(df: DataFrame, col: str, levels: list[str], prefix: str | None = None) -> DataFrame:
    """Replace ``col`` by one 0/1 column per level (``<prefix>_<level>``); no level is dropped."""
    prefix = prefix or col
    return df.select(*[c for c in df.columns if c != col], *[
        (F.col(col) == F.lit(level)).cast("int").alias(f"{prefix}_{_slug(level)}")
        for level in levels])


def binary_encode(df: DataFrame, col: str, levels: list[str], prefix: str | None = None) -> DataFrame:
    """Replace ``col`` by the bits of its level number (levels numbered from 1), high bit first."""
    prefix = prefix or col
    number = F.lit(0)
    for i, level in reversed(list(enumerate(levels, start=1))):
        number = F.when(F.col(col) == F.lit(level), F.lit(i)).otherwise(number)
    width = max(1, len(levels).bit_length())
    bits = [(F.shiftright(number, width - 1 - b) % 2).cast("int").alias(f"{prefix}_{b}")
            for b in range(width)]
    return df.select(*[c for c in df.columns if c != col], *bits)


def columns_by_type(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: 'numeric' for integer and floating types, 'categorical' for text."""
    kinds = []
    for field in df.schema.fields:
        if isinstance(field.dataType, NumericType):
            kinds.append((field.name, "numeric"))
        elif isinstance(field.dataType, StringType):
            kinds.append((field.name, "categorical"))
    return spark.createDataFrame(kinds, "column string, kind string")
