"""Ledger roll-ups: one feature row per account, per loan, and the model table.

The ledger is aggregated once per account and only then joined to loans
(aggregate before join).  Every aggregate here merges partial results, so the
map side pre-aggregates each account's postings before the shuffle on
``account_id``; an account holding a tenth of the ledger costs one partial row
per task, not a tenth of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import months_30d, yymmdd_to_date
from ledgerlens.functions.ledger import DISPONENT, signed_amount
from ledgerlens.functions.offers import OFFER_TERMS, nearest_term, offer_amount
from ledgerlens.operators.ledger import clean_transactions

# Columns of the model table, in order.
MODEL_FEATURES = ("average_withdrawn", "balance_std", "balance_mean", "date_diff",
                  "amount_loan", "duration", "disp")
MODEL_COLUMNS = ("loan_id", "average_withdrawn", "balance_std", "balance_mean", "date_diff",
                 "amount_loan", "duration", "status", "disp")
ACCOUNT_FEATURES = ("amount_std", "amount_mean", "num_transactions", "total_withdrawn",
                    "average_withdrawn", "balance_std", "balance_mean", "date_diff")
# Loan features that a first screening drops as uninformative.
SCREENED_OUT = ("num_transactions", "total_withdrawn", "amount_mean", "amount_std")


def history_months(ledger: DataFrame) -> DataFrame:
    """First and last posting day per account and the 30-day months between them."""
    day = yymmdd_to_date("date")
    per_account = ledger.groupBy("account_id").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    return per_account.select(
        "account_id", "first_day", "last_day",
        months_30d("first_day", "last_day").alias("date_diff"))


def account_features(ledger: DataFrame, key: str = "account_id") -> DataFrame:
    """One feature row per account with postings, or per value of another ``key``.

    ``a`` is the signed amount (withdrawals negative).  Standard deviations are
    sample ones and NULL under two values; postings with a NULL amount still
    count for the dates.
    """
    a = signed_amount()
    neg = F.when(a < 0, a)
    day = yymmdd_to_date("date")
    per_account = ledger.groupBy(key).agg(
        F.stddev_samp(a).alias("amount_std"),
        F.avg(a).alias("amount_mean"),
        F.count(a).alias("num_transactions"),
        F.abs(F.coalesce(F.sum(neg), F.lit(0.0))).alias("total_withdrawn"),
        F.abs(F.coalesce(F.avg(neg), F.lit(0.0))).alias("average_withdrawn"),
        F.stddev_samp("balance").alias("balance_std"),
        F.avg("balance").alias("balance_mean"),
        F.min(day).alias("_first"),
        F.max(day).alias("_last"),
    )
    return per_account.select(
        key, *ACCOUNT_FEATURES[:-1],
        months_30d("_first", "_last").alias("date_diff"))


def disponent_flags(disp: DataFrame) -> DataFrame:
    """Accounts with a disposition of type exactly 'DISPONENT', one row each."""
    return (disp.filter(F.col("type") == DISPONENT)
            .select("account_id").distinct().withColumn("_has_disponent", F.lit(1)))


def with_disponent_flag(df: DataFrame, disp: DataFrame, out: str = "disp") -> DataFrame:
    """Add ``out`` = 1 when the row's account has a disponent, else 0."""
    flagged = df.join(disponent_flags(disp), "account_id", "left")
    return flagged.withColumn(out, F.coalesce(F.col("_has_disponent"), F.lit(0))).drop(
        "_has_disponent")


def loan_features(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Full feature row per loan whose account has postings, with the loan's raw terms."""
    feats = account_features(ledger)
    terms = loans.select("loan_id", "account_id", F.col("amount").alias("amount_loan"),
                         "duration", "status")
    return terms.join(feats, "account_id").select(
        "loan_id", "account_id", *ACCOUNT_FEATURES, "amount_loan", "duration", "status")


def binary_status(c: str = "status"):
    """1 for a repaid loan, 0 for any other known outcome, NULL when unknown."""
    s = F.col(c)
    return F.when(s.isNull(), F.lit(None).cast("int")).otherwise((s == 1).cast("int"))


def model_table(ledger: DataFrame, loans: DataFrame, disp: DataFrame) -> DataFrame:
    """One row per labelled loan with postings: features, binary status, disponent flag."""
    labelled = loans.filter(F.col("status").isNotNull())
    rows = with_disponent_flag(loan_features(ledger, labelled), disp)
    return rows.select(
        "loan_id", "average_withdrawn", "balance_std", "balance_mean", "date_diff",
        "amount_loan", "duration", binary_status().alias("status"), "disp")


def posting_level_table(ledger: DataFrame, loans: DataFrame, disp: DataFrame) -> DataFrame:
    """Every posting of a loan account beside its loan's terms, binary outcome and disponent flag."""
    terms = with_disponent_flag(loans, disp).select(
        "loan_id", "account_id", F.col("amount").alias("amount_loan"), "duration", "payments",
        binary_status().alias("status"), "disp")
    return terms.join(clean_transactions(ledger), "account_id").select(
        "loan_id", "trans_id", "account_id", "amount_loan", "duration", "payments", "status", "disp",
        "date", "type", "amount_trans", "balance")


def features_at_grant(ledger: DataFrame, loans: DataFrame, disp: DataFrame) -> DataFrame:
    """The model table as it stood when each loan was granted.

    A loan's history is the postings of its account before the day of the grant,
    so nothing that follows the decision reaches its features.  Loans without a
    known outcome or without an earlier posting are left out.  Each posting meets
    the few loans of its account and is summed up per loan before the shuffle.
    """
    granted = loans.filter("status IS NOT NULL").withColumn("granted", yymmdd_to_date("date")).drop("date")
    terms = granted.select("loan_id", "account_id", "granted")
    earlier = ledger.join(terms, "account_id").filter(yymmdd_to_date("date") < F.col("granted"))
    rows = with_disponent_flag(granted.join(account_features(earlier, "loan_id"), "loan_id"), disp)
    return rows.withColumn("amount_loan", F.col("amount")).withColumn("status", binary_status()).select(*MODEL_COLUMNS)


def scoring_table(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Model-table features of every unlabelled loan whose account has postings."""
    unlabelled = loans.filter(F.col("status").isNull())
    return loan_features(ledger, unlabelled).select(
        "loan_id", "account_id", *[c for c in MODEL_FEATURES if c != "disp"])


def loan_offer(features: DataFrame, terms=OFFER_TERMS) -> DataFrame:
    """Offer per account: amount from balance mean and spread, term nearest its history length."""
    return features.select(
        "account_id",
        offer_amount().alias("amount_loan"),
        nearest_term("date_diff", terms).alias("duration"),
        F.lit(0).alias("payments"),
    )


def is_active(n: str = "num_transactions", months: str = "date_diff"):
    """At least ten postings and three per 30-day month (any count passes under 30 days)."""
    return (F.col(n) >= 10) & ((F.col(months) == 0) | (F.col(n) >= 3 * F.col(months)))


def active_accounts(features: DataFrame) -> DataFrame:
    """Accounts busy enough to size an offer."""
    return features.filter(is_active()).select("account_id", "num_transactions", "date_diff")


def offer_candidates(ledger: DataFrame, loans: DataFrame, disp: DataFrame,
                     terms=OFFER_TERMS) -> DataFrame:
    """Model rows of offers to active accounts that have postings but no loan.

    The offer's ``loan_id`` is its ``account_id``; an offer below zero (or with
    no balance spread) is not viable and is dropped.
    """
    loan_accounts = loans.select("account_id").distinct()
    feats = account_features(ledger).join(loan_accounts, "account_id", "left_anti")
    offers = (feats.filter(is_active())
              .withColumn("amount_loan", offer_amount())
              .withColumn("duration", nearest_term("date_diff", terms))
              .filter(F.col("amount_loan") >= 0))
    rows = with_disponent_flag(offers, disp)
    return rows.select(
        F.col("account_id").alias("loan_id"), "average_withdrawn", "balance_std",
        "balance_mean", "date_diff", "amount_loan", "duration", "disp")
