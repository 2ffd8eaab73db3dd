"""Column expressions and tail probabilities on hand-made values."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from ledgerlens.functions import epoch_seconds, nearest_term, threshold_label, yymmdd_to_date
from ledgerlens.functions.distributions import chi2_upper, t_two_sided
from ledgerlens.operators.features import is_active


def test_yymmdd_century_and_invalid_dates(spark):
    df = spark.createDataFrame([(930705,), (101,), (690101,), (681231,), (931345,), (-5,), (None,)],
                               "d int")
    got = dict(df.select("d", yymmdd_to_date("d").alias("day")).collect())
    assert got[930705] == dt.date(1993, 7, 5)
    assert got[101] == dt.date(2000, 1, 1)
    assert got[690101] == dt.date(1969, 1, 1)
    assert got[681231] == dt.date(2068, 12, 31)
    assert got[931345] is None and got[-5] is None and got[None] is None


def test_epoch_seconds(spark):
    df = spark.createDataFrame([(930705,)], "d int")
    (secs,) = df.select(epoch_seconds(yymmdd_to_date("d"))).first()
    assert secs == int(dt.datetime(1993, 7, 5, tzinfo=dt.timezone.utc).timestamp())


def test_nearest_term_ties_go_short(spark):
    months = [0, 18, 19, 36, 37, 54, 55, 200]
    df = spark.createDataFrame([(m,) for m in months], "m int")
    got = dict(df.select("m", nearest_term("m")).collect())
    assert [got[m] for m in months] == [12, 12, 24, 24, 48, 48, 60, 60]


def test_active_rule_and_strict_threshold(spark):
    df = spark.createDataFrame([(9, 1), (10, 0), (12, 4), (11, 4)], "num_transactions int, date_diff int")
    kept = sorted(tuple(r) for r in df.filter(is_active()).collect())
    assert kept == [(10, 0), (12, 4)]
    p = spark.createDataFrame([(0.5,), (0.5000001,), (0.2,)], "p double")
    assert [r[0] for r in p.select(threshold_label("p")).collect()] == [0, 1, 0]


def test_tail_probabilities():
    # Two-sided Student's t and chi-square tails at textbook points.
    assert math.isclose(t_two_sided(2.0, 10), 0.0733880, rel_tol=1e-5)
    assert math.isclose(t_two_sided(0.0, 5), 1.0)
    assert math.isclose(chi2_upper(3.841459, 1), 0.05, rel_tol=1e-5)
    assert math.isclose(chi2_upper(5.991465, 2), 0.05, rel_tol=1e-5)
    assert math.isclose(chi2_upper(18.307038, 10), 0.05, rel_tol=1e-5)


def test_signed_amount_only_exact_withdrawal_spellings(spark):
    from ledgerlens.functions import signed_amount
    df = spark.createDataFrame(
        [("withdrawal", 5.0), ("withdrawal in cash", 5.0), ("Withdrawal", 5.0), ("credit", 5.0),
         ("withdrawal", None)], "type string, amount double")
    got = [r[0] for r in df.select(signed_amount()).collect()]
    assert got == [-5.0, -5.0, 5.0, 5.0, None]
    assert F is not None
