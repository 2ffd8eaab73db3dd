"""Activity jobs: monthly flows, posting regularity, owner age and defaulting clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import activity, ledger
from ledgerlens.plans.sql_fragments import LOANS, POSTINGS, day_sql
from ledgerlens.sources.tables import BankTables

_DIRECTION = ("CASE WHEN type = 'credit' THEN 'credit' "
              "WHEN type IN ('withdrawal', 'withdrawal in cash') THEN 'withdrawal' END")

MONTHLY_ACTIVITY_SQL = f"""WITH {POSTINGS}
SELECT account_id, year({day_sql()}) AS year, month({day_sql()}) AS month, count(*) AS postings,
       coalesce(sum(CASE WHEN {_DIRECTION} = 'credit' THEN amount END), 0) AS credits,
       coalesce(sum(CASE WHEN {_DIRECTION} = 'withdrawal' THEN amount END), 0) AS withdrawals,
       coalesce(sum(CASE WHEN {_DIRECTION} = 'credit' THEN amount END), 0)
         - coalesce(sum(CASE WHEN {_DIRECTION} = 'withdrawal' THEN amount END), 0) AS net_flow
FROM postings GROUP BY 1, 2, 3"""


def monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Postings, credits, withdrawals and net flow per account and calendar month."""
    trans = BankTables(spark, folder).trans
    return activity.monthly_activity(ledger.postings(trans, ("account_id", "date", "type", "amount")))


POSTING_GAPS_SQL = f"""WITH {POSTINGS},
d AS (SELECT trans_id, account_id, {_DIRECTION} AS direction, {day_sql()} AS day, amount FROM postings),
p AS (SELECT account_id, direction,
             date_diff('day', lag(day) OVER w, day) AS gap, amount - lag(amount) OVER w AS change,
             row_number() OVER w AS i
      FROM d WHERE direction IS NOT NULL
      WINDOW w AS (PARTITION BY account_id, direction ORDER BY day, trans_id))
SELECT account_id, direction, count(*) AS gaps, avg(gap) AS mean_gap_days, var_samp(gap) AS var_gap_days,
       avg(change) AS mean_amount_change, var_samp(change) AS var_amount_change
FROM p WHERE i > 1 GROUP BY 1, 2"""


def posting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Regularity of credits and of withdrawals per account: gaps in days and amount changes."""
    trans = BankTables(spark, folder).trans
    return activity.posting_gaps(ledger.postings(trans, ("account_id", "date", "type", "amount")))


CLIENT_AGE_AT_LOAN_SQL = f"""WITH {LOANS},
g AS (SELECT loan_id, account_id, {day_sql()} AS granted FROM loans)
SELECT g.loan_id, d.client_id,
       CASE WHEN c.birth_date IS NULL THEN NULL ELSE CAST(
         year(granted) - year(c.birth_date)
         - CASE WHEN month(granted) < month(c.birth_date)
                  OR (month(granted) = month(c.birth_date) AND day(granted) < day(c.birth_date))
                THEN 1 ELSE 0 END AS INT) END AS age
FROM g JOIN disp d ON d.account_id = g.account_id AND d.type = 'OWNER'
JOIN client c ON c.client_id = d.client_id"""


def client_age_at_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Each loan's account owner and the owner's age on the grant day."""
    t = BankTables(spark, folder)
    return activity.client_age_at_loan(ledger.distinct_loans(t.loan), t.disp, t.client)


DEFAULTING_CLIENTS_SQL = f"""WITH {LOANS}
SELECT d.client_id, d.type AS "right", l.account_id, l.loan_id, l.amount,
       t.name AS district, t.region
FROM loans l JOIN disp d ON d.account_id = l.account_id
LEFT JOIN client c ON c.client_id = d.client_id
LEFT JOIN district t ON t.code = c.district_id
WHERE l.status = -1"""


def defaulting_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Owners and disponents of accounts whose loan was not repaid, with their home district."""
    t = BankTables(spark, folder)
    return activity.defaulting_clients(ledger.distinct_loans(t.loan), t.disp, t.client, t.district)


MONTHLY_FLOW_FEATURES_SQL = f"""WITH m AS ({MONTHLY_ACTIVITY_SQL})
SELECT account_id, count(*) AS active_months, avg(postings) AS mean_monthly_postings,
       avg(credits) AS mean_monthly_credits, stddev_samp(credits) AS std_monthly_credits,
       avg(withdrawals) AS mean_monthly_withdrawals, stddev_samp(withdrawals) AS std_monthly_withdrawals
FROM m GROUP BY account_id"""


def monthly_flow_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: active months, mean monthly postings, mean and spread of monthly credits and withdrawals."""
    trans = BankTables(spark, folder).trans
    return activity.monthly_flow_features(
        ledger.postings(trans, ("account_id", "date", "type", "amount")))
