"""Account, disposition, card and loan lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import DISPONENT
from ledgerlens.operators.features import with_disponent_flag


def flag_disponent(account: DataFrame, disp: DataFrame) -> DataFrame:
    """Every account with ``disp`` 1/0 and a 'disponent' / 'no_disponent' label."""
    flagged = with_disponent_flag(account.select("account_id"), disp)
    label = F.when(F.col("disp") == 1, "disponent").otherwise("no_disponent")
    return flagged.select("account_id", "disp", label.alias("disp_label"))


def disponent_accounts(loans: DataFrame, disp: DataFrame) -> DataFrame:
    """Loan accounts that have a disponent, once each."""
    return (disp.filter(F.col("type") == DISPONENT).select("account_id")
            .join(loans.select("account_id"), "account_id", "left_semi").distinct())


def loan_account_cards(card: DataFrame, disp: DataFrame, loans: DataFrame) -> DataFrame:
    """Cards whose disposition belongs to a loan account: ``(card_id, account_id, card_type)``."""
    holders = disp.select("disp_id", "account_id").join(
        loans.select("account_id"), "account_id", "left_semi")
    return card.join(holders, "disp_id").select(
        "card_id", "account_id", F.col("type").alias("card_type"))


def repaid_short_loans(loans: DataFrame, durations=(12, 24, 36)) -> DataFrame:
    """Repaid loans whose term is one of ``durations``."""
    return loans.filter((F.col("status") == 1) & F.col("duration").isin(*durations))
