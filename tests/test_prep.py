"""Splits, folds, undersampling, weights and scaling: their laws on generated rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import prep


@pytest.fixture()
def rows(spark):
    # 1,000 made-up loans, about 15% unpaid.
    return spark.range(1, 1001).select(
        F.col("id").alias("loan_id"),
        F.when(F.col("id") % 7 == 0, 0).otherwise(1).alias("status"),
        (F.col("id") * 3.5).alias("x"), F.when(F.col("id") % 50 == 0, None).otherwise(
            F.col("id") % 13).cast("double").alias("y"))


def test_holdout_split_is_stable_and_near_one_fifth(rows):
    a = dict(prep.holdout_split(rows).select("loan_id", "split").collect())
    b = dict(prep.holdout_split(rows.repartition(9).orderBy(F.rand(1))).select("loan_id", "split").collect())
    assert a == b
    share = sum(1 for v in a.values() if v == "test") / len(a)
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / len(a))
    other = dict(prep.holdout_split(rows, seed=7).select("loan_id", "split").collect())
    assert other != a


def test_stratified_folds_balanced_per_class(rows):
    folds = prep.stratified_folds(rows, "status", "loan_id", seed=3)
    sizes = folds.groupBy("status", "fold").count().collect()
    for status in (0, 1):
        counts = [r["count"] for r in sizes if r["status"] == status]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    again = prep.stratified_folds(rows.repartition(3), "status", "loan_id", seed=3)
    assert dict(folds.select("loan_id", "fold").collect()) == dict(again.select("loan_id", "fold").collect())


def test_undersample_equal_classes_without_repeats(rows):
    chosen = prep.undersample(rows, "status", "loan_id", seed=1)
    counts = dict(chosen.groupBy("status").count().collect())
    assert counts[0] == counts[1] == rows.filter("status = 0").count()
    assert chosen.select("loan_id").distinct().count() == chosen.count()
    again = prep.undersample(rows.repartition(5), "status", "loan_id", seed=1)
    assert sorted(r[0] for r in chosen.select("loan_id").collect()) == \
        sorted(r[0] for r in again.select("loan_id").collect())


def test_balanced_weights_sum_to_half(rows):
    w = prep.balanced_weights(rows, "status")
    totals = dict(w.groupBy("status").agg(F.sum("weight")).collect())
    assert math.isclose(totals[0], 500.0) and math.isclose(totals[1], 500.0)


def test_scalers_use_training_statistics(spark):
    train = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (5.0, 5.0)], "x double, c double")
    test = spark.createDataFrame([(7.0, 6.0), (None, 5.0)], "x double, c double")
    b = prep.fit_minmax(train, ["x", "c"])
    out = prep.apply_minmax(test, b).collect()
    assert out[0]["x"] == 1.5 and out[0]["c"] == 0.0 and out[1]["x"] is None
    s = prep.fit_standard(train, ["x", "c"])
    z = prep.apply_standard(test, s).collect()
    assert math.isclose(z[0]["x"], (7 - 3) / math.sqrt(8 / 3)) and z[0]["c"] == 1.0
