"""Statistics on hand-made values, checked against closed forms and NumPy."""

from __future__ import annotations

import math

import numpy as np

from ledgerlens.operators import metrics, profile, stats
from ledgerlens.operators.ranks import average_rank, global_row_number, global_running_sum


def test_column_profile_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,), (None,)], "v double")
    r = profile.column_profile(df, ["v"]).first()
    assert r["rows"] == 5 and r["nulls"] == 1 and r["distinct"] == 4
    assert math.isclose(r["skew"], 0.7684, abs_tol=1e-4)
    assert math.isclose(r["kurtosis"], -1.0, abs_tol=1e-9)
    assert math.isclose(r["q1"], 1.75)
    assert math.isclose(r["std"], np.std([1, 2, 4, 9], ddof=1))


def test_chi_square_example_with_yates(spark):
    # The disp x status counts [[46, 207], [0, 75]] as rows.
    rows = [(0, 0)] * 46 + [(0, 1)] * 207 + [(1, 1)] * 75
    df = spark.createDataFrame(rows, "disp int, status int")
    r = stats.chi_square_test(df, "disp", "status", [0, 1], [0, 1]).first()
    assert math.isclose(r["statistic"], 14.3887, abs_tol=1e-4)
    assert r["dof"] == 1 and 0 < r["p_value"] < 0.001
    plain = stats.chi_square_test(df, "disp", "status", [0, 1], [0, 1], yates=False).first()
    assert math.isclose(plain["statistic"], 15.8607, abs_tol=1e-4)


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(1, 0, 0.1), (2, 0, 0.5), (3, 1, 0.5), (4, 1, 0.9)],
                               "loan_id long, actual int, score double")
    assert math.isclose(metrics.roc_auc(df, "actual", "score").first()["auc"], 0.875)
    curve = metrics.roc_curve(df, "actual", "score").orderBy("seq").collect()
    assert [(r["fpr"], r["tpr"]) for r in curve] == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    one_class = df.filter("actual = 1")
    assert metrics.roc_auc(one_class, "actual", "score").first()["auc"] is None


def test_average_rank_and_row_numbers(spark):
    values = [5.0, 1.0, 5.0, None, 3.0, 5.0, 1.0]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double")
    got = dict((r["id"], r["r"]) for r in average_rank(df, "v", ["id"], "r").collect())
    assert got == {1: 1.5, 6: 1.5, 4: 3.0, 0: 5.0, 2: 5.0, 5: 5.0, 3: None}
    many = spark.range(0, 5000).selectExpr("(id * 7919) % 5000 AS k").repartition(7)
    numbered = global_row_number(many, ["k"], "seq", num_partitions=5)
    assert numbered.filter("seq != k + 1").count() == 0
    sums = global_running_sum(many.selectExpr("k", "1 AS one"), ["k"], ["one"], num_partitions=3)
    assert sums.filter("cum_one != k + 1").count() == 0


def test_pearson_and_spearman_against_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=200)
    y = 0.5 * x + rng.normal(size=200)
    z = np.where(rng.random(200) < 0.1, np.nan, rng.normal(size=200))
    rows = [(i, float(a), float(b), None if np.isnan(c) else float(c), 1.0)
            for i, (a, b, c) in enumerate(zip(x, y, z))]
    df = spark.createDataFrame(rows, "id long, x double, y double, z double, k double")
    m = {(r["x"], r["y"]): r for r in stats.pearson_matrix(df, ["x", "y", "z", "k"]).collect()}
    assert math.isclose(m[("x", "y")]["r"], np.corrcoef(x, y)[0, 1], rel_tol=1e-9)
    keep = ~np.isnan(z)
    assert m[("x", "z")]["n"] == keep.sum()
    assert math.isclose(m[("x", "z")]["r"], np.corrcoef(x[keep], z[keep])[0, 1], rel_tol=1e-9)
    assert m[("x", "k")]["r"] is None
    sp = {(r["x"], r["y"]): r["rho"] for r in stats.spearman_matrix(df, ["x", "y", "z"], "id").collect()}

    def ranks(v):
        order = v.argsort()
        out = np.empty(len(v))
        out[order] = np.arange(1, len(v) + 1)
        return out

    assert math.isclose(sp[("x", "y")], np.corrcoef(ranks(x), ranks(y))[0, 1], rel_tol=1e-9)
    assert math.isclose(sp[("y", "z")], np.corrcoef(ranks(y[keep]), ranks(z[keep]))[0, 1], rel_tol=1e-9)


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(120, 3))
    y = 1.0 + x @ np.array([0.5, -1.0, 0.0]) + rng.normal(scale=0.5, size=120)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, y double")
    out = {r["term"]: r for r in stats.ols_significance(df, ["a", "b", "c"], "y").collect()}
    design = np.hstack([np.ones((120, 1)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ beta
    sigma2 = resid @ resid / (120 - 4)
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(design.T @ design)))
    for i, term in enumerate(["intercept", "a", "b", "c"]):
        assert math.isclose(out[term]["estimate"], beta[i], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(out[term]["std_error"], se[i], rel_tol=1e-6)
    assert out["b"]["p_value"] < 1e-6 and out["c"]["p_value"] > 0.001


def test_histogram_edges_and_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,), (None,)], "v double")
    h = profile.histogram(df, "v", 5).orderBy("bin").collect()
    assert [r["rows"] for r in h] == [2, 0, 0, 0, 1]
    assert h[0]["lower"] == 0.0 and h[-1]["upper"] == 10.0
    same = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    h2 = profile.histogram(same, "v", 4).orderBy("bin").collect()
    assert h2[0]["lower"] == 2.5 and h2[-1]["upper"] == 3.5 and sum(r["rows"] for r in h2) == 2


def test_ols_is_null_for_a_singular_design(spark):
    # Made-up rows: b is exactly twice a, so the design has no unique solution.
    rows = [(float(i), float(2 * i), float(i % 3)) for i in range(30)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    out = stats.ols_significance(df, ["a", "b"], "y").collect()
    assert [r["term"] for r in out] == ["intercept", "a", "b"]
    assert all(r["estimate"] is None and r["p_value"] is None for r in out)


def test_frequency_percent_rounds_exact_halves_up(spark):
    # 1 of 8 known values is 12.5%; 1 of 80 is 1.25%, an exact half at the third place.
    rows = [("a",)] + [("b",)] * 79 + [(None,)] * 3
    out = {r["operation"]: r for r in profile.frequency_table(
        spark.createDataFrame(rows, "operation string"), "operation").collect()}
    assert out["a"]["percent"] == 1.25 and out["b"]["percent"] == 98.75
    assert out[None]["rows"] == 3 and out[None]["percent"] is None
    rows = [("a",)] + [("b",)] * 199
    out = {r["operation"]: r["percent"] for r in profile.frequency_table(
        spark.createDataFrame(rows, "operation string"), "operation").collect()}
    assert out == {"a": 0.5, "b": 99.5}
    rows = [("a",)] * 123 + [("b",)] * 877
    out = {r["operation"]: r["percent"] for r in profile.frequency_table(
        spark.createDataFrame(rows, "operation string"), "operation").collect()}
    assert out == {"a": 12.3, "b": 87.7}


def test_frequency_percent_third_place_half(spark):
    rows = [("a",)] + [("b",)] * 799
    out = {r["operation"]: r["percent"] for r in profile.frequency_table(
        spark.createDataFrame(rows, "operation string"), "operation").collect()}
    assert out == {"a": 0.13, "b": 99.88}
