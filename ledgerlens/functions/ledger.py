"""Per-posting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Posting types: the two withdrawal spellings merge into one level.
CREDIT = "credit"
WITHDRAWAL = "withdrawal"
CASH_WITHDRAWAL = "withdrawal in cash"
WITHDRAWAL_TYPES = (WITHDRAWAL, CASH_WITHDRAWAL)
# Disposition type of a second authorised user on an account.
DISPONENT = "DISPONENT"


def normalized_type(c: str = "type") -> Column:
    """'withdrawal in cash' becomes 'withdrawal'; every other value is kept."""
    t = F.col(c)
    return F.when(t == CASH_WITHDRAWAL, F.lit(WITHDRAWAL)).otherwise(t)


def signed_amount(amount: str = "amount", type_col: str = "type") -> Column:
    """Withdrawals negative, everything else as given; NULL stays NULL."""
    a = F.col(amount)
    return F.when(F.col(type_col).isin(*WITHDRAWAL_TYPES), -a).otherwise(a)
