"""Account activity: monthly flows, regularity of postings, client facts behind loans.

Consecutive postings of an account are paired without a window partitioned
by account (one account may hold a large share of the ledger): rows are
numbered globally in (account, direction, day, trans_id) order and each row
is joined to the row numbered just before it, an equi-join on a uniformly
spread key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import yymmdd_to_date
from ledgerlens.functions.ledger import CREDIT, WITHDRAWAL_TYPES
from ledgerlens.operators.ranks import global_row_number

OWNER = "OWNER"


def direction():
    """'credit' for credits, 'withdrawal' for both withdrawal spellings, NULL otherwise."""
    t = F.col("type")
    return F.when(t == CREDIT, "credit").when(t.isin(*WITHDRAWAL_TYPES), "withdrawal")


def monthly_activity(ledger: DataFrame) -> DataFrame:
    """Per account and calendar month: postings, credit and withdrawal totals, net flow."""
    day = yymmdd_to_date("date")
    rows = ledger.select("account_id", F.year(day).alias("year"), F.month(day).alias("month"),
                         direction().alias("_dir"), "amount")
    credit = F.when(F.col("_dir") == "credit", F.col("amount"))
    withdrawal = F.when(F.col("_dir") == "withdrawal", F.col("amount"))
    out = rows.groupBy("account_id", "year", "month").agg(
        F.count(F.lit(1)).alias("postings"),
        F.coalesce(F.sum(credit), F.lit(0.0)).alias("credits"),
        F.coalesce(F.sum(withdrawal), F.lit(0.0)).alias("withdrawals"))
    return out.withColumn("net_flow", F.col("credits") - F.col("withdrawals"))


def posting_gaps(ledger: DataFrame) -> DataFrame:
    """Per account and direction: days and amount changes between consecutive postings.

    Postings of one direction are ordered by day, then ``trans_id``; each
    posting after the first gives one gap (days since the previous one) and
    one amount change.  NULL amounts give NULL changes, which the means skip.
    """
    rows = ledger.select("trans_id", "account_id", direction().alias("direction"),
                         yymmdd_to_date("date").alias("day"), "amount") \
        .filter(F.col("direction").isNotNull() & F.col("day").isNotNull())
    numbered = global_row_number(rows, ["account_id", "direction", "day", "trans_id"], "_seq")
    before = numbered.select((F.col("_seq") + 1).alias("_seq"), "account_id", "direction",
                             F.col("day").alias("_prev_day"), F.col("amount").alias("_prev_amount"))
    pairs = numbered.join(before, ["_seq", "account_id", "direction"])
    gap = F.datediff("day", "_prev_day").cast("double")
    change = F.col("amount") - F.col("_prev_amount")
    stats = pairs.groupBy("account_id", "direction").agg(
        F.count(F.lit(1)).alias("gaps"), F.avg(gap).alias("mean_gap_days"),
        F.var_samp(gap).alias("var_gap_days"), F.avg(change).alias("mean_amount_change"),
        F.var_samp(change).alias("var_amount_change"))
    return stats


def client_age_at_loan(loans: DataFrame, disp: DataFrame, client: DataFrame) -> DataFrame:
    """Per loan: the account owner and the owner's age in whole years on the grant day."""
    owners = disp.filter(F.col("type") == OWNER).select("account_id", "client_id")
    rows = loans.select("loan_id", "account_id", yymmdd_to_date("date").alias("_granted")) \
        .join(owners, "account_id").join(client.select("client_id", "birth_date"), "client_id")
    years = F.year("_granted") - F.year("birth_date")
    before_birthday = (F.month("_granted") < F.month("birth_date")) | (
        (F.month("_granted") == F.month("birth_date"))
        & (F.dayofmonth("_granted") < F.dayofmonth("birth_date")))
    age = (years - F.when(before_birthday, 1).otherwise(0)).cast("int")
    return rows.select("loan_id", "client_id", F.when(F.col("birth_date").isNotNull(), age).alias("age"))


def defaulting_clients(loans: DataFrame, disp: DataFrame, client: DataFrame,
                       district: DataFrame) -> DataFrame:
    """Clients with a right on an account whose loan was not repaid, with their home district."""
    unpaid = loans.filter(F.col("status") == -1).select("loan_id", "account_id", "amount")
    rights = disp.select("client_id", "account_id", F.col("type").alias("right"))
    homes = client.select("client_id", "district_id").join(
        district.select(F.col("code").alias("district_id"), F.col("name").alias("district"), "region"),
        "district_id", "left")
    return unpaid.join(rights, "account_id").join(homes, "client_id", "left").select(
        "client_id", "right", "account_id", "loan_id", "amount", "district", "region")




def monthly_flow_features(ledger: DataFrame) -> DataFrame:
    """Per account: active months and the mean and spread of its monthly flows.

    Built on ``monthly_activity``: both roll-ups merge partial aggregates, so a
    busy account is pre-aggregated on the map side at each level.  Spreads are
    sample standard deviations (NULL for a single active month).
    """
    months = monthly_activity(ledger)
    return months.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("active_months"),
        F.avg("postings").alias("mean_monthly_postings"),
        F.avg("credits").alias("mean_monthly_credits"),
        F.stddev_samp("credits").alias("std_monthly_credits"),
        F.avg("withdrawals").alias("mean_monthly_withdrawals"),
        F.stddev_samp("withdrawals").alias("std_monthly_withdrawals"))
