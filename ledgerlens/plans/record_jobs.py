"""Jobs on linked records and on loans as they stood at a given time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import drift, features, ledger
from ledgerlens.operators.references import with_broken_references
from ledgerlens.plans.io import write_parquet
from ledgerlens.plans.sql_fragments import ACCOUNT_FEATURES, DISPONENTS, LOANS, POSTINGS, day_sql
from ledgerlens.session import run_dir
from ledgerlens.sources.tables import BankTables

BUCKETS = 32  # of the posting-level table; raise it with the ledger

LOAN_TRANSACTIONS_SQL = f"""WITH {POSTINGS}, {LOANS}, {DISPONENTS}
SELECT l.loan_id, p.trans_id, account_id, l.amount AS amount_loan, l.duration, l.payments,
       CAST(l.status = 1 AS INT) AS status, CASE WHEN d.account_id IS NULL THEN 0 ELSE 1 END AS disp, p.date,
       CASE WHEN p.type = 'withdrawal in cash' THEN 'withdrawal' ELSE p.type END AS type,
       p.amount AS amount_trans, p.balance
FROM loans l JOIN postings p USING (account_id) LEFT JOIN disponents d USING (account_id)"""


def loan_transactions(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Every posting of a loan account beside its loan, for analysis without aggregation.

    Written as a catalog table bucketed by account, so that later joins and
    roll-ups by account need no shuffle.
    """
    t = BankTables(spark, folder)
    postings = ledger.postings(t.trans.join(t.loan.select("account_id").distinct(), "account_id", "left_semi"),
                               ledger.FEATURE_INPUT)
    rows = features.posting_level_table(postings, ledger.distinct_loans(t.loan), t.disp)
    name = f"loan_transactions_{uuid.uuid4().hex}"
    (rows.write.format("parquet").option("path", run_dir(spark, "loan_transactions"))
     .bucketBy(buckets, "account_id").saveAsTable(name))
    return spark.table(name)


FEATURES_AT_GRANT_SQL = f"""WITH loans AS (SELECT DISTINCT * FROM running_loan WHERE status IS NOT NULL),
postings AS (
  SELECT l.loan_id AS account_id, p.type, p.amount, p.balance, p.date
  FROM (SELECT DISTINCT * FROM trans) p JOIN loans l USING (account_id)
  WHERE {day_sql("p.date")} < {day_sql("l.date")}), {ACCOUNT_FEATURES}, {DISPONENTS}
SELECT l.loan_id, f.average_withdrawn, f.balance_std, f.balance_mean, f.date_diff, l.amount AS amount_loan,
       l.duration, CAST(l.status = 1 AS INT) AS status, CASE WHEN d.account_id IS NULL THEN 0 ELSE 1 END AS disp
FROM loans l JOIN account_features f ON f.account_id = l.loan_id LEFT JOIN disponents d ON d.account_id = l.account_id"""


def features_at_grant(spark: SparkSession, folder: str) -> DataFrame:
    """The model table of running loans, with each account's history cut before the grant."""
    t = BankTables(spark, folder)
    postings = ledger.postings(t.trans.join(t.running_loan.select("account_id").distinct(), "account_id", "left_semi"),
                               ledger.FEATURE_INPUT)
    rows = features.features_at_grant(postings, ledger.distinct_loans(t.running_loan), t.disp)
    return write_parquet(rows, run_dir(spark, "features_at_grant"))


FEATURE_DRIFT_SQL = f"""WITH {POSTINGS}, {LOANS}, {ACCOUNT_FEATURES}, {DISPONENTS},
rows AS (
  SELECT l.status IS NOT NULL AS labelled, unnest([
    {{'feature': 'average_withdrawn', 'value': average_withdrawn}}, {{'feature': 'balance_std', 'value': balance_std}},
    {{'feature': 'balance_mean', 'value': balance_mean}}, {{'feature': 'date_diff', 'value': CAST(date_diff AS DOUBLE)}},
    {{'feature': 'amount_loan', 'value': CAST(l.amount AS DOUBLE)}}, {{'feature': 'duration', 'value': CAST(l.duration AS DOUBLE)}},
    {{'feature': 'disp', 'value': CASE WHEN d.account_id IS NULL THEN 0.0 ELSE 1.0 END}}]) AS f
  FROM loans l JOIN account_features USING (account_id) LEFT JOIN disponents d USING (account_id)),
given AS (SELECT labelled, f.feature AS feature, f.value AS value FROM rows WHERE f.value IS NOT NULL),
sizes AS (
  SELECT feature, count(*) FILTER (labelled) AS n_labelled, count(*) FILTER (NOT labelled) AS n_unlabelled,
         avg(value) FILTER (labelled) AS mean_labelled, avg(value) FILTER (NOT labelled) AS mean_unlabelled
  FROM given GROUP BY feature),
shares AS (
  SELECT feature, count(*) FILTER (labelled) OVER upto AS a, count(*) FILTER (NOT labelled) OVER upto AS b
  FROM given WINDOW upto AS (PARTITION BY feature ORDER BY value RANGE UNBOUNDED PRECEDING))
SELECT feature, n_labelled, n_unlabelled, mean_labelled, mean_unlabelled,
       max(abs(a / nullif(n_labelled, 0) - b / nullif(n_unlabelled, 0))) AS distance
FROM shares JOIN sizes USING (feature) GROUP BY ALL"""


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the loans to be scored resemble those the model learned from."""
    t = BankTables(spark, folder)
    postings = ledger.postings(t.trans.join(t.loan.select("account_id").distinct(), "account_id", "left_semi"),
                               ledger.FEATURE_INPUT)
    rows = features.with_disponent_flag(features.loan_features(postings, ledger.distinct_loans(t.loan)), t.disp)
    found = drift.feature_drift(rows.withColumn("labelled", F.col("status").isNotNull()), features.MODEL_FEATURES, "labelled")
    return found.toDF("feature", "n_labelled", "n_unlabelled", "mean_labelled", "mean_unlabelled", "distance")


# Child column: the parent column that must hold its values.
REFERENCES = {
    "trans.account_id": "account.account_id", "loan.account_id": "account.account_id",
    "disp.account_id": "account.account_id", "disp.client_id": "client.client_id", "card.disp_id": "disp.disp_id",
    "account.district_id": "district.code", "client.district_id": "district.code",
}

QUARANTINE_ORPHANS_SQL = "WITH " + POSTINGS + ", " + LOANS + " " + " UNION ALL ".join(
    f"""SELECT '{child}' AS child, '{parent}' AS parent, count(*) AS row_count,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM {parent.split('.')[0]} p WHERE p.{parent.split('.')[1]} = c.{child.split('.')[1]})) AS orphans
FROM {dict(trans='postings', loan='loans').get(child.split('.')[0], child.split('.')[0])} c"""
    for child, parent in REFERENCES.items())


def quarantine_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside rows that refer to records that don't exist, and count them by reference.

    Each table is written once under the run's folder, its linked rows in
    ``linked=true`` and the others, with the names of their ``broken`` columns, in
    ``linked=false``.
    """
    t, out, counts = BankTables(spark, folder), run_dir(spark, "quarantine_orphans"), []
    for table in dict.fromkeys(child.split(".")[0] for child in REFERENCES):
        own = {child.split(".")[1]: parent for child, parent in REFERENCES.items() if child.startswith(f"{table}.")}
        rows = getattr(t, table)
        if table in ("trans", "loan"):
            rows = rows.distinct()
        known = {column: getattr(t, parent.split(".")[0]).select(parent.split(".")[1]) for column, parent in own.items()}
        judged = with_broken_references(rows, known).withColumn("linked", F.size("broken") == 0)
        written = write_parquet(judged, f"{out}/{table}", ["linked"])
        totals = written.agg(F.count(F.lit(1)).alias("n"), *[
            F.count_if(F.array_contains("broken", column)).alias(column) for column in own])
        counts.append(totals.select(F.inline(F.array(*[
            F.struct(F.lit(f"{table}.{column}").alias("child"), F.lit(parent).alias("parent"),
                     F.col("n").alias("row_count"), F.col(column).alias("orphans")) for column, parent in own.items()]))))
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result
