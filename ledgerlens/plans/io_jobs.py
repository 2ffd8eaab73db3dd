"""Jobs that write and read the ledger in other layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import ledger
from ledgerlens.sources import account_store, delimited
from ledgerlens.session import run_dir
from ledgerlens.sources.tables import BankTables


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole ledger, copies included, as CSV with a header and read it back."""
    return delimited.csv_round_trip(BankTables(spark, folder).trans, run_dir(spark, "csv_round_trip"))


def write_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Write each account's postings to its own folder; return rows written per account."""
    path = account_store.write_by_account(
        ledger.postings(BankTables(spark, folder).trans), run_dir(spark, "write_by_account"))
    return account_store.rows_per_account(spark, path)


def approx_column_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of posting amount and balance (rank error well under 1%)."""
    from ledgerlens.operators.approx import approx_quantiles
    rows = ledger.postings(BankTables(spark, folder).trans, ("amount", "balance"))
    return approx_quantiles(rows, ["amount", "balance"], [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])


def approx_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct accounts posting per calendar month."""
    from ledgerlens.operators.approx import approx_distinct_per_month
    trans = BankTables(spark, folder).trans.select("account_id", "date")
    return approx_distinct_per_month(trans, "date", "account_id", "accounts")



CSV_ROUND_TRIP_SQL = "SELECT * FROM trans"
WRITE_BY_ACCOUNT_SQL = "SELECT account_id, count(*) AS rows FROM (SELECT DISTINCT * FROM trans) GROUP BY account_id"


def approx_knn(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate five nearest training loans of each test loan (min-max scaled features)."""
    from ledgerlens.operators import prep
    from ledgerlens.operators.neighbours import approx_nearest_neighbours
    from ledgerlens.plans.model_jobs import FEATURES, split_model_table
    train, test = split_model_table(spark, folder)
    bounds = prep.fit_minmax(train, FEATURES)
    return approx_nearest_neighbours(prep.apply_minmax(test, bounds), prep.apply_minmax(train, bounds),
                                     FEATURES, 5)
