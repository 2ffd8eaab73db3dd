"""Feature roll-ups and ledger joins on a small hand-made ledger."""

from __future__ import annotations

import math

import pytest

from ledgerlens.operators import features, ledger

# Made up for the test: three accounts, one with a single posting.
POSTINGS = [
    (1, 10, 950101, "credit", 1000.0, 1000.0),
    (2, 10, 950131, "withdrawal", 200.0, 800.0),
    (3, 10, 950302, "withdrawal in cash", 400.0, 400.0),
    (4, 20, 950110, "credit", 500.0, 500.0),
    (5, 30, 950101, "credit", 100.0, 100.0),
    (6, 30, 950130, "credit", 100.0, 200.0),
]
SCHEMA = "trans_id long, account_id long, date int, type string, amount double, balance double"


@pytest.fixture()
def trans(spark):
    # The last posting is re-delivered once, as an exact copy.
    return spark.createDataFrame(POSTINGS + [POSTINGS[-1]], SCHEMA)


def test_account_features_example(trans):
    rows = {r["account_id"]: r for r in features.account_features(ledger.postings(trans)).collect()}
    a = rows[10]
    assert math.isclose(a["amount_std"], 757.1878, abs_tol=1e-4)
    assert math.isclose(a["amount_mean"], 133.3333, abs_tol=1e-4)
    assert a["num_transactions"] == 3
    assert a["total_withdrawn"] == 600 and a["average_withdrawn"] == 300
    assert math.isclose(a["balance_std"], 305.5050, abs_tol=1e-4)
    assert math.isclose(a["balance_mean"], 733.3333, abs_tol=1e-4)
    assert a["date_diff"] == 2
    b = rows[20]
    assert b["amount_std"] is None and b["balance_std"] is None
    assert b["total_withdrawn"] == 0 and b["average_withdrawn"] == 0 and b["date_diff"] == 0
    c = rows[30]
    assert c["amount_std"] == 0 and c["num_transactions"] == 2
    assert math.isclose(c["balance_std"], 70.7107, abs_tol=1e-4) and c["date_diff"] == 0


def test_loan_joins_keep_and_drop_the_right_loans(spark, trans):
    # Loan ids run against account order; loan 3's account has no postings.
    loans = spark.createDataFrame(
        [(2, 10, 960101, 1000, 12, 84, 1), (1, 20, 960101, 1000, 12, 84, -1),
         (3, 40, 960101, 1000, 12, 84, None)],
        "loan_id long, account_id long, date int, amount long, duration int, payments long, status int")
    posted = ledger.postings(trans)
    feats = {r["loan_id"]: r for r in features.loan_features(posted, loans).collect()}
    assert set(feats) == {1, 2}
    assert feats[2]["date_diff"] == 2 and feats[1]["date_diff"] == 0
    joined = ledger.loan_ledger(posted, loans)
    assert joined.filter("loan_id = 3").count() == 1
    assert joined.filter("loan_id = 3").first()["trans_id"] is None
    assert joined.filter("loan_id = 2").count() == 3
    without = ledger.accounts_without_loan(posted, loans)
    assert sorted(r["account_id"] for r in without.collect()) == [30, 30]


def test_offer_candidates_and_disponent_flag(spark, trans):
    loans = spark.createDataFrame([(2, 10, 960101, 1000, 12, 84, 1)],
                                  "loan_id long, account_id long, date int, amount long, "
                                  "duration int, payments long, status int")
    disp = spark.createDataFrame([(1, 1, 30, "OWNER"), (2, 2, 30, "DISPONENT"), (3, 3, 20, "disponent")],
                                 "disp_id long, client_id long, account_id long, type string")
    # Account 30 has two postings: too few for an offer; account 20 has one.
    assert features.offer_candidates(ledger.postings(trans), loans, disp).count() == 0
    flags = dict(features.with_disponent_flag(
        spark.createDataFrame([(10,), (20,), (30,)], "account_id long"), disp).collect())
    assert flags == {10: 0, 20: 0, 30: 1}


def test_loan_transactions_columns(spark, trans):
    loans = spark.createDataFrame([(2, 10, 960101, 1000, 12, 84, 1), (3, 40, 960101, 500, 12, 42, None)],
                                  "loan_id long, account_id long, date int, amount long, "
                                  "duration int, payments long, status int")
    rows = ledger.loan_transactions(ledger.postings(trans), loans).collect()
    assert len(rows) == 3 and {r["loan_id"] for r in rows} == {2}
    assert {r["type"] for r in rows} == {"credit", "withdrawal"}
    assert all(r["amount_loan"] == 1000 for r in rows)
    assert sorted(r["amount_trans"] for r in rows) == [200.0, 400.0, 1000.0]
