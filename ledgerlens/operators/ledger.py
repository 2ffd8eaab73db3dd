"""Ledger-level operators: one row per posting in, one row per posting out.

Re-delivered postings are exact copies that share a ``trans_id``, so
``postings`` removes them with a hash aggregate on the selected columns
(``trans_id`` among them).  The shuffle is keyed by whole rows that include
``trans_id``, which spreads evenly even when one account holds a large share
of the ledger, and it carries only the columns the job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import epoch_seconds, yymmdd_to_date
from ledgerlens.functions.ledger import normalized_type
from ledgerlens.operators.ranks import global_row_number


# Posting columns that the feature roll-ups read.
FEATURE_INPUT = ("account_id", "date", "type", "amount", "balance")


def postings(trans: DataFrame, columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """The ledger with re-delivered copies removed: one row per ``trans_id``.

    Copies are exact, so distinct rows of ``trans_id`` plus ``columns`` are one
    row per posting.  Selecting the columns first keeps the de-duplicating
    shuffle narrow; a hash aggregate on whole rows needs no sort (``first``
    over text columns would fall back to a sort-based aggregate).  Copies are
    few, so rows go to their ``trans_id``'s partition first: comparing them where
    they are read would hold a whole input split in memory and drop almost none.
    """
    if columns is not None:
        trans = trans.select("trans_id", *[c for c in columns if c != "trans_id"])
    return trans.repartition("trans_id").distinct()


def distinct_loans(loan: DataFrame) -> DataFrame:
    """The loans with re-sent copies removed: one row per ``loan_id`` (copies are exact)."""
    return loan.distinct()


def with_day(df: DataFrame, date_col: str = "date", out: str = "day") -> DataFrame:
    """Add the calendar date parsed from a ``yymmdd`` column."""
    return df.withColumn(out, yymmdd_to_date(date_col))


def clean_transactions(ledger: DataFrame) -> DataFrame:
    """Modelling columns of each posting: unsigned ``amount_trans``, merged withdrawal type."""
    return ledger.select(
        "trans_id", "account_id", "date",
        normalized_type("type").alias("type"),
        F.col("amount").alias("amount_trans"),
        "balance",
    )


def parse_dates(ledger: DataFrame) -> DataFrame:
    """Each posting's calendar day and its epoch seconds."""
    day = yymmdd_to_date("date")
    return ledger.select("trans_id", day.alias("day"), epoch_seconds(day).alias("epoch_seconds"))


def sort_ledger(ledger: DataFrame) -> DataFrame:
    """Postings ordered by account, day and ``trans_id``, numbered ``seq`` from 1.

    The numbering is a distributed global row number (range partitioning plus
    per-partition offsets), not a single-partition window.
    """
    with_keys = with_day(ledger).select(
        "trans_id", "account_id", "day", "type", "amount", "balance")
    numbered = global_row_number(with_keys, ["account_id", "day", "trans_id"], "seq")
    # The numbering keeps the range partitions in order, so the rows already
    # come out in ``seq`` order, partition by partition: no second global sort.
    return numbered.select(
        "seq", "trans_id", "account_id", epoch_seconds("day").alias("date_epoch"),
        "type", "amount", "balance",
    )


def accounts_without_loan(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Postings of every account that has no loan, whatever the loan's status."""
    loan_accounts = loans.select("account_id").distinct()
    return ledger.join(loan_accounts, "account_id", "left_anti").select(*ledger.columns)


def loan_ledger(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Every loan beside every posting of its account; a loan without postings keeps one row.

    Written as an inner join plus the loans without postings, rather than a
    left outer join, so that adaptive execution may split the skewed ledger
    side of the join.
    """
    loan_cols = loans.select(
        "loan_id", "account_id", F.col("amount").alias("amount_loan"),
        "duration", "payments", "status")
    posting_cols = ledger.select(
        "account_id", "trans_id", "type", F.col("amount").alias("amount_trans"), "balance")
    matched = loan_cols.join(posting_cols, "account_id")
    posting_accounts = ledger.select("account_id").distinct()
    unmatched = (loan_cols.join(posting_accounts, "account_id", "left_anti")
                 .select(*loan_cols.columns,
                         F.lit(None).cast("long").alias("trans_id"),
                         F.lit(None).cast("string").alias("type"),
                         F.lit(None).cast("double").alias("amount_trans"),
                         F.lit(None).cast("double").alias("balance")))
    out = ["loan_id", "amount_loan", "duration", "payments", "status",
           "trans_id", "type", "amount_trans", "balance"]
    return matched.select(*out).unionByName(unmatched.select(*out))


def loan_transactions(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Each loan beside every posting of its account, in modelling columns.

    The loan amount becomes ``amount_loan``; postings are cleaned as in
    ``clean_transactions`` (unsigned ``amount_trans``, merged withdrawal type)
    and keep ``date``; loans whose account has no posting drop out.  An inner
    join, so adaptive execution can split a hot account's postings.
    """
    terms = loans.select("loan_id", "account_id", F.col("amount").alias("amount_loan"),
                         "duration", "payments", "status")
    return terms.join(clean_transactions(ledger), "account_id")


def loan_states(loans: DataFrame) -> DataFrame:
    """One row per loan account: 'paid', 'unpaid' or 'unknown' from its loan's status."""
    per_account = loans.groupBy("account_id").agg(
        F.min_by("status", "loan_id").alias("status"))
    state = (F.when(F.col("status") == 1, "paid")
             .when(F.col("status") == -1, "unpaid")
             .when(F.col("status").isNull(), "unknown")
             .otherwise("other"))
    return per_account.select("account_id", state.alias("loan_state"))


def account_timeline(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Each posting's day, balance, operation and amount, tagged by its account's loan outcome."""
    timeline = with_day(ledger).join(loan_states(loans), "account_id", "left")
    return timeline.select(
        "account_id", "trans_id", "day", "balance", "operation", "amount",
        F.coalesce(F.col("loan_state"), F.lit("no loan")).alias("loan_state"),
    )
