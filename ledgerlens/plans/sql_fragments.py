"""Shared pieces of the reference SQL (DuckDB dialect) that the tests compare jobs with.

The bank tables are registered as views under their own names.
"""

# The ledger with re-delivered copies removed.
POSTINGS = "postings AS (SELECT DISTINCT * FROM trans)"
# The loans with re-sent copies removed.
LOANS = "loans AS (SELECT DISTINCT * FROM loan)"


def day_sql(c: str = "date") -> str:
    """A yymmdd integer as a DATE, with 69-99 read as 19xx."""
    return (f"make_date(CAST({c} // 10000 + CASE WHEN {c} // 10000 >= 69 THEN 1900 ELSE 2000 END AS INT), "
            f"CAST({c} // 100 % 100 AS INT), CAST({c} % 100 AS INT))")


SIGNED = "CASE WHEN type IN ('withdrawal', 'withdrawal in cash') THEN -amount ELSE amount END"

# One feature row per account with postings.
ACCOUNT_FEATURES = f"""account_features AS (
  SELECT account_id,
         stddev_samp(a) AS amount_std, avg(a) AS amount_mean, count(a) AS num_transactions,
         abs(coalesce(sum(CASE WHEN a < 0 THEN a END), 0)) AS total_withdrawn,
         abs(coalesce(avg(CASE WHEN a < 0 THEN a END), 0)) AS average_withdrawn,
         stddev_samp(balance) AS balance_std, avg(balance) AS balance_mean,
         CAST(floor(date_diff('day', min(day), max(day)) / 30) AS INT) AS date_diff
  FROM (SELECT account_id, {SIGNED} AS a, balance, {day_sql()} AS day FROM postings)
  GROUP BY account_id)"""

DISPONENTS = "disponents AS (SELECT DISTINCT account_id FROM disp WHERE type = 'DISPONENT')"

# The model table: one row per labelled loan with postings.
MODEL_TABLE = f"""{POSTINGS}, {LOANS}, {ACCOUNT_FEATURES}, {DISPONENTS},
model_table AS (
  SELECT l.loan_id, f.average_withdrawn, f.balance_std, f.balance_mean, f.date_diff,
         l.amount AS amount_loan, l.duration,
         CAST(l.status = 1 AS INT) AS status,
         CASE WHEN d.account_id IS NULL THEN 0 ELSE 1 END AS disp
  FROM loans l JOIN account_features f USING (account_id)
  LEFT JOIN disponents d USING (account_id)
  WHERE l.status IS NOT NULL)"""
