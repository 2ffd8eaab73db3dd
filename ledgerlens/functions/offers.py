"""Loan-offer sizing and decision thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms, in months, that an offer can carry.  36 is deliberately absent from
# the offer list, although granted loans use it.
OFFER_TERMS = (12, 24, 48, 60)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nearest_term(months: str | Column, terms: Sequence[int] = OFFER_TERMS) -> Column:
    """The term closest to ``months``; a tie goes to the shorter term."""
    m = _col(months)
    ordered = sorted(terms)
    expr = F.lit(ordered[-1])
    # Walk from the longest midpoint down so the first matching bound wins.
    for lo, hi in reversed(list(zip(ordered, ordered[1:]))):
        expr = F.when(m <= (lo + hi) / 2.0, F.lit(lo)).otherwise(expr)
    return expr.cast("int")


def offer_amount(balance_mean: str | Column = "balance_mean",
                 balance_std: str | Column = "balance_std",
                 months: str | Column = "date_diff") -> Column:
    """What an account can carry: (mean - 2 * spread) of its balance, times its months of history."""
    return (_col(balance_mean) - 2 * _col(balance_std)) * _col(months)


def threshold_label(p: str | Column, threshold: float = 0.5) -> Column:
    """Class 1 only when ``p`` is strictly above ``threshold``."""
    return (_col(p) > F.lit(threshold)).cast("int")
