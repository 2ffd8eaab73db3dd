"""Jobs on linked records and on loans at their grant, against reference SQL and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import drift, features
from ledgerlens.operators.references import with_broken_references
from ledgerlens.plans import record_jobs as rj
from tests.compare import assert_same_rows

CASES = [
    (rj.loan_transactions, rj.LOAN_TRANSACTIONS_SQL),
    (rj.features_at_grant, rj.FEATURES_AT_GRANT_SQL),
    (rj.feature_drift, rj.FEATURE_DRIFT_SQL),
    (rj.quarantine_orphans, rj.QUARANTINE_ORPHANS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_reference_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), folder, sql)


def test_postings_from_the_grant_day_on_change_nothing(spark):
    loans = spark.createDataFrame([(1, 7, 960510, 1200, 12, 100, 1), (2, 7, 970101, 2400, 24, 100, -1)],
                                  "loan_id long, account_id long, date int, amount long, duration int, payments long, status int")
    disp = spark.createDataFrame([], "account_id long, type string")
    before = [(7, 960101, "credit", 10.0, 10.0), (7, 960509, "withdrawal", 4.0, 6.0)]
    after = [(7, 960510, "credit", 500.0, 506.0), (7, 961231, "withdrawal", 6.0, 500.0), (7, 970101, "withdrawal", 99.0, 1.0)]
    columns = "account_id long, date int, type string, amount double, balance double"

    def row(postings, loan):
        table = features.features_at_grant(spark.createDataFrame(postings, columns), loans, disp)
        return [tuple(r) for r in table.filter(F.col("loan_id") == loan).collect()]

    assert row(before, 1) == row(before + after, 1) == [(1, 4.0, pytest.approx(8 ** 0.5), 8.0, 4, 1200, 12, 1, 0)]
    assert row(before + after[:2], 2) == row(before + after, 2) != row(before, 2)


def test_distance_with_ties_scaling_and_empty_groups(spark):
    rows = spark.createDataFrame([(True, 1.0, None), (True, 1.0, None), (True, 3.0, None), (False, 1.0, 5.0), (False, 9.0, 6.0)],
                                 "own boolean, x double, y double").withColumn("z", F.col("x") * 7)
    got = {r["feature"]: tuple(r)[1:] for r in drift.feature_drift(rows, ["x", "y", "z"], "own").collect()}
    assert got["x"] == (3, 2, pytest.approx(5 / 3), 5.0, pytest.approx(0.5))
    assert got["z"][4] == got["x"][4] and got["y"] == (0, 2, None, 5.5, None)


def test_a_row_with_two_broken_references_stands_once(spark):
    child = spark.createDataFrame([(1, 1, 1), (2, 9, 8), (3, None, 1), (3, None, 1)], "id int, a int, b int")
    known = spark.createDataFrame([(1,), (1,), (2,)], "key int")
    got = sorted((r["id"], tuple(r["broken"])) for r in with_broken_references(child, {"a": known, "b": known}).collect())
    assert got == [(1, ()), (2, ("a", "b")), (3, ("a",)), (3, ("a",))]


def test_posting_level_table_groups_by_account_without_a_shuffle(spark, folder):
    plan = (rj.loan_transactions(spark, folder).groupBy("account_id").count()
            ._jdf.queryExecution().executedPlan().toString())
    assert "Exchange" not in plan
