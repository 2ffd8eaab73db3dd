"""Dates stored as ``yymmdd`` integers.

Spark's ``yyMMdd`` pattern maps two-digit years to 2000-2099, which would put
1993 postings in 2093, so the century is set here explicitly: 69-99 mean
1969-1999 and 00-68 mean 2000-2068.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First two-digit year read as 19xx.
CENTURY_PIVOT = 69


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yymmdd_to_date(c: str | Column) -> Column:
    """``930705`` -> 1993-07-05; NULL for a value that is not a valid date."""
    d = _col(c)
    yy = F.floor(d / 10000)
    mm = F.floor(d / 100) % 100
    dd = d % 100
    year = yy + F.when(yy >= CENTURY_PIVOT, F.lit(1900)).otherwise(F.lit(2000))
    valid = (d >= 0) & (d <= 991231)
    stamp = F.try_make_timestamp_ntz(
        year.cast("int"), mm.cast("int"), dd.cast("int"),
        F.lit(0), F.lit(0), F.lit(0))
    return F.when(valid, stamp.cast("date"))


def epoch_seconds(day: str | Column) -> Column:
    """Seconds from 1970-01-01 00:00 UTC to midnight UTC of ``day``."""
    return F.unix_date(_col(day)).cast("long") * F.lit(86400)


def months_30d(first_day: str | Column, last_day: str | Column) -> Column:
    """Whole 30-day months from ``first_day`` to ``last_day`` (not calendar months)."""
    return F.floor(F.datediff(_col(last_day), _col(first_day)) / 30).cast("int")
