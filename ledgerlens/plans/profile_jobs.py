"""Profiling jobs: the tables behind the distribution and comparison charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import CREDIT, WITHDRAWAL_TYPES
from ledgerlens.operators import profile
from ledgerlens.plans.ledger_jobs import _loans, _postings, model_table
from ledgerlens.plans.sql_fragments import LOANS, MODEL_TABLE, POSTINGS
from ledgerlens.sources.tables import BankTables

VALUE_COUNTS_SQL = """SELECT type, count(*) AS cards,
       count(*) / sum(count(*)) OVER () AS share
FROM card WHERE type IS NOT NULL GROUP BY type"""


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cards per card type with each type's share."""
    return profile.value_counts(BankTables(spark, folder).card, "type", "cards", "share")


FREQUENCY_TABLE_SQL = f"""WITH {POSTINGS}
SELECT operation, count(*) AS rows,
       CASE WHEN operation IS NULL THEN NULL
            ELSE ((20000 * count(*) + (SELECT count(operation) FROM postings))
                  // (2 * (SELECT count(operation) FROM postings))) / 100.0 END AS percent
FROM postings GROUP BY operation"""


def frequency_table(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per operation, NULL included; percentages over known operations."""
    return profile.frequency_table(_postings(spark, folder, ("operation",)), "operation")


STATUS_DISTRIBUTION_SQL = f"WITH {LOANS} SELECT status, count(*) AS loans FROM loans GROUP BY status"


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct loans per repayment status, unknown included."""
    return _loans(spark, folder).groupBy("status").agg(F.count(F.lit(1)).alias("loans"))


ACCOUNT_AVERAGES_SQL = f"""WITH {POSTINGS}
SELECT account_id,
       avg(CASE WHEN type = 'credit' THEN amount END) AS mean_credit,
       avg(CASE WHEN type IN ('withdrawal', 'withdrawal in cash') THEN amount END) AS mean_withdrawal,
       avg(balance) AS mean_balance
FROM postings WHERE account_id IN (SELECT account_id FROM loan) GROUP BY account_id"""


def account_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per loan account: mean credit, mean (unsigned) withdrawal and mean balance."""
    loan_accounts = BankTables(spark, folder).loan.select("account_id")
    rows = _postings(spark, folder, ("account_id", "type", "amount", "balance")).join(
        loan_accounts, "account_id", "left_semi")
    return rows.groupBy("account_id").agg(
        F.avg(F.when(F.col("type") == CREDIT, F.col("amount"))).alias("mean_credit"),
        F.avg(F.when(F.col("type").isin(*WITHDRAWAL_TYPES), F.col("amount"))).alias("mean_withdrawal"),
        F.avg("balance").alias("mean_balance"))


def _profile_sql(c: str) -> str:
    q = lambda p: f"quantile_cont({c}, {p})"
    return f"""SELECT '{c}' AS "column", count(*) AS rows, count(*) - count({c}) AS nulls,
  100.0 * (count(*) - count({c})) / count(*) AS null_pct, count(DISTINCT {c}) AS "distinct",
  min({c}) AS min, {q(0.25)} AS q1, {q(0.5)} AS median, {q(0.75)} AS q3, max({c}) AS max,
  avg({c}) AS mean, stddev_samp({c}) AS std, var_samp({c}) AS variance,
  avg(power({c} - (SELECT avg({c}) FROM postings), 3)) / power(var_pop({c}), 1.5) AS skew,
  avg(power({c} - (SELECT avg({c}) FROM postings), 4)) / power(var_pop({c}), 2) - 3 AS kurtosis,
  {q(0.01)} AS p1, {q(0.05)} AS p5, {q(0.95)} AS p95, {q(0.99)} AS p99 FROM postings"""


COLUMN_PROFILE_SQL = f"WITH {POSTINGS} {_profile_sql('amount')} UNION ALL {_profile_sql('balance')}"


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the ledger's amount and balance columns."""
    return profile.column_profile(_postings(spark, folder, ("amount", "balance")), ["amount", "balance"])


HISTOGRAM_SQL = f"""WITH {POSTINGS},
s AS (SELECT CASE WHEN min(balance) = max(balance) THEN min(balance) - 0.5 ELSE min(balance) END AS lo,
             CASE WHEN min(balance) = max(balance) THEN max(balance) + 0.5 ELSE max(balance) END AS hi
      FROM postings),
b AS (SELECT least(greatest(CAST(floor((balance - lo) / ((hi - lo) / 25)) AS INT) + 1, 1), 25) AS bin
      FROM postings, s WHERE balance IS NOT NULL)
SELECT g.bin, lo + (g.bin - 1) * (hi - lo) / 25 AS lower, lo + g.bin * (hi - lo) / 25 AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS rows
FROM (SELECT CAST(range AS INT) AS bin FROM range(1, 26)) g, s"""


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Posting balances in 25 equal-width bins."""
    h = profile.histogram(_postings(spark, folder, ("balance",)), "balance", 25)
    return h.select("bin", "lower", "upper", "rows")


PIVOT_MEAN_SQL = f"""WITH {LOANS}
SELECT duration, avg(CASE WHEN status = 1 THEN amount END) AS paid,
       avg(CASE WHEN status = -1 THEN amount END) AS unpaid
FROM loans WHERE status IS NOT NULL GROUP BY duration"""


def pivot_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean loan amount by term (rows) and repayment status (columns)."""
    loans = _loans(spark, folder).filter(F.col("status").isNotNull())
    wide = profile.pivot_mean(loans, "status", "duration", "amount", [1, -1])
    return wide.select("duration", F.col("1").alias("paid"), F.col("-1").alias("unpaid"))


CLASS_HISTOGRAM_SQL = f"""WITH {MODEL_TABLE},
v AS (SELECT status, balance_mean AS x FROM model_table WHERE balance_mean IS NOT NULL),
s AS (SELECT status, count(*) AS n,
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v GROUP BY status),
b AS (SELECT v.status, least(greatest(CAST(floor((x - lo) / ((hi - lo) / 40)) AS INT) + 1, 1), 40) AS bin
      FROM v JOIN s USING (status)),
c AS (SELECT status, bin, count(*) AS rows FROM b GROUP BY ALL)
SELECT s.status, g.bin, lo + (g.bin - 1) * (hi - lo) / 40 AS lower, lo + g.bin * (hi - lo) / 40 AS upper,
       coalesce(c.rows, 0) / (n * (hi - lo) / 40) AS density
FROM s CROSS JOIN (SELECT CAST(range AS INT) AS bin FROM range(1, 41)) g
LEFT JOIN c ON c.status = s.status AND c.bin = g.bin"""


def class_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Density histogram of mean balance, repaid and unpaid loans each with their own 40 bins."""
    return profile.class_histogram(model_table(spark, folder), "balance_mean", "status", 40)


BOX_FEATURES = ("average_withdrawn", "balance_std", "balance_mean", "date_diff", "amount_loan",
                "duration")


def _box_sql(c: str) -> str:
    return f"""SELECT '{c}' AS feature, n, mean, q1, median, q3,
  (SELECT min({c}) FROM model_table WHERE {c} >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max({c}) FROM model_table WHERE {c} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM model_table WHERE {c} < (SELECT min({c}) FROM model_table WHERE {c} >= q1 - 1.5 * (q3 - q1))
      OR {c} > (SELECT max({c}) FROM model_table WHERE {c} <= q3 + 1.5 * (q3 - q1))) AS outliers
FROM (SELECT count({c}) AS n, avg({c}) AS mean, quantile_cont({c}, 0.25) AS q1,
             quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3 FROM model_table)"""


BOX_SUMMARY_SQL = f"WITH {MODEL_TABLE} " + " UNION ALL ".join(_box_sql(c) for c in BOX_FEATURES)


def box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot summary of each model feature."""
    return profile.box_summary(model_table(spark, folder), BOX_FEATURES)


DENSITY_CURVE_SQL = f"""WITH {MODEL_TABLE},
v AS (SELECT balance_mean AS x FROM model_table WHERE balance_mean IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) * power(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(range AS INT) AS point, lo - 3 * h + (range - 1) * (hi - lo + 6 * h) / 199 AS x, n, h
      FROM s, range(1, 201))
SELECT point, g.x, sum(exp(-power((g.x - v.x) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, g.x, n, h"""


def density_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of loans' mean balance on a 200-point grid."""
    return profile.density_curve(model_table(spark, folder), "balance_mean", 200)


CONTINGENCY_SQL = f"""WITH {MODEL_TABLE}
SELECT d.disp, s.status, (SELECT count(*) FROM model_table m WHERE m.disp = d.disp AND m.status = s.status) AS loans
FROM (VALUES (0), (1)) d(disp), (VALUES (0), (1)) s(status)"""


def contingency(spark: SparkSession, folder: str) -> DataFrame:
    """Disponent flag by repayment, zero cells included."""
    return profile.contingency(model_table(spark, folder), "disp", "status", [0, 1], [0, 1], "loans")


SCATTER_POINTS_SQL = f"""WITH {MODEL_TABLE}
SELECT loan_id, balance_mean AS x, average_withdrawn AS y, status FROM model_table"""


def scatter_points(spark: SparkSession, folder: str) -> DataFrame:
    """Mean balance against average withdrawal, per loan, with its status."""
    return model_table(spark, folder).select(
        "loan_id", F.col("balance_mean").alias("x"), F.col("average_withdrawn").alias("y"), "status")


CLUSTER_FEATURES = ("average_withdrawn", "balance_std", "balance_mean", "date_diff", "amount_loan")


def _cluster_sql(c: str) -> str:
    return (f"SELECT duration AS cluster, '{c}' AS feature, count(*) AS size, count({c}) AS n, "
            f"avg({c}) AS mean, var_samp({c}) AS variance FROM model_table GROUP BY duration")


CLUSTER_SUMMARY_SQL = f"WITH {MODEL_TABLE} " + " UNION ALL ".join(
    _cluster_sql(c) for c in CLUSTER_FEATURES)


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, centre and spread of each loan-term group, per feature."""
    rows = model_table(spark, folder).withColumnRenamed("duration", "cluster") \
        .withColumn("duration", F.col("cluster"))
    return profile.cluster_summary(rows, "cluster", CLUSTER_FEATURES)


COLUMNS_BY_TYPE_SQL = """SELECT column_name AS "column",
  CASE WHEN column_type IN ('VARCHAR') THEN 'categorical' ELSE 'numeric' END AS kind
FROM (DESCRIBE district)"""


def columns_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric and categorical columns of the district table, by declared type."""
    from ledgerlens.operators.encode import columns_by_type as split
    return split(spark, BankTables(spark, folder).district)


