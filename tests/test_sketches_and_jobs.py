"""Sketch error bounds, component variances, elbow laws and end-to-end job shapes."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.functions.distributions import t_two_sided
from ledgerlens.operators import approx, segments, stats
from ledgerlens.plans import offer_jobs, segment_jobs


def test_approx_quantiles_within_rank_bound(spark):
    rng = np.random.default_rng(2)
    vals = rng.lognormal(size=5000)
    df = spark.createDataFrame([(float(v),) for v in vals], "amount double")
    qs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    out = {r["q"]: r["value"] for r in approx.approx_quantiles(df, ["amount"], qs).collect()}
    ordered = np.sort(vals)
    n = len(vals)
    for q in qs:
        rank = np.searchsorted(ordered, out[q]) + 1
        assert abs(rank - q * n) <= 0.01 * n + 1
    assert [out[q] for q in qs] == sorted(out[q] for q in qs)


def test_approx_distinct_per_month_within_five_percent(spark):
    rows = spark.range(0, 40000).select(
        (F.col("id") % 3000).alias("account_id"),
        (F.lit(930100) + (F.col("id") % 3) * 100 + 1).cast("int").alias("date"))
    got = approx.approx_distinct_per_month(rows, "date", "account_id", "accounts").collect()
    # Each month holds the 1,000 accounts whose id falls in that month's residue class.
    exact = {r["m"]: r["n"] for r in rows.groupBy(F.col("date").alias("m")).agg(
        F.count_distinct("account_id").alias("n")).collect()}
    assert len(got) == 3 and set(exact.values()) == {1000}
    for r in got:
        assert abs(r["accounts"] - 1000) <= 0.05 * 1000


def test_component_variances_match_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 4)) @ rng.normal(size=(4, 4))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    table = segments.pca_by_variance(df, ["a", "b", "c", "d"], 0.8).orderBy("k").collect()
    eig = np.sort(np.linalg.eigvalsh(np.corrcoef(x.T)))[::-1]
    assert np.allclose([r["variance"] for r in table], eig, atol=1e-9)
    cum = np.cumsum(eig) / eig.sum()
    first = int(np.argmax(cum >= 0.8)) + 1
    assert [r["kept"] for r in table] == [k + 1 <= first for k in range(4)]


def test_elbow_starts_at_total_sum_of_squares(spark):
    rng = np.random.default_rng(6)
    pts = rng.normal(size=(90, 2)) + np.repeat(np.array([[0, 0], [6, 0], [0, 6]]), 30, axis=0)
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)],
                               "loan_id long, pc1 double, pc2 double")
    curve = segments.elbow_curve(df, ["pc1", "pc2"], range(1, 5), starts=4).orderBy("k").collect()
    assert math.isclose(curve[0]["wcss"], ((pts - pts.mean(0)) ** 2).sum(), rel_tol=1e-9)
    assert curve[0]["delta"] == 0.0
    assert all(b["wcss"] <= a["wcss"] + 1e-9 for a, b in zip(curve, curve[1:]))
    assert all(math.isclose(r["delta"], r["wcss"] - p["wcss"]) for p, r in zip(curve, curve[1:]))


def test_pearson_test_p_values(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=60)
    y = (x + rng.normal(scale=2, size=60) > 0).astype(int)
    df = spark.createDataFrame([(float(a), int(b), 1.0) for a, b in zip(x, y)], "x double, status int, k double")
    out = {r["feature"]: r for r in stats.pearson_test(df, ["x", "k"], "status").collect()}
    r = np.corrcoef(x, y)[0, 1]
    t = r * math.sqrt(58 / (1 - r * r))
    assert math.isclose(out["x"]["r"], r, rel_tol=1e-9)
    assert math.isclose(out["x"]["p_value"], t_two_sided(t, 58), rel_tol=1e-9)
    assert out["k"]["r"] is None and out["k"]["p_value"] is None


def test_scoring_jobs_shapes(spark, data_root):
    folder = f"{data_root}/sf0.001"
    scores = offer_jobs.score_applications(spark, folder).collect()
    loans = spark.read.parquet(f"{folder}/loan.parquet").filter("status IS NULL")
    assert {r["Id"] for r in scores} <= {r["loan_id"] for r in loans.collect()}
    assert all(r["Predicted"] is None or 0 <= r["Predicted"] <= 1 for r in scores)
    union = offer_jobs.self_train(spark, folder).collect()
    keys = [(r["is_pseudo"], r["loan_id"]) for r in union]
    assert len(keys) == len(set(keys)) and any(k[0] for k in keys) and any(not k[0] for k in keys)
    assert all(r["p_paid"] is None or 0 <= r["p_paid"] <= 1 for r in union)
    seg = segment_jobs.segment_accounts(spark, folder).collect()
    assert len(seg) == 4 and all(-1 <= r["silhouette"] <= 1 and r["clusters"] == 4 for r in seg)


def test_knn_sweep_and_two_model_scores(spark, data_root):
    from ledgerlens.plans import model_jobs
    folder = f"{data_root}/sf0.01"
    sweep = model_jobs.knn_sweep(spark, folder).collect()
    assert [r["k"] for r in sweep] == list(range(2, 198, 5))
    assert sum(r["best"] for r in sweep) == 1
    best = next(r for r in sweep if r["best"])
    assert best["accuracy"] == max(r["accuracy"] for r in sweep)
    assert all(r["accuracy"] < best["accuracy"] for r in sweep if r["k"] < best["k"])
    two = offer_jobs.score_two_models(spark, folder).collect()
    unlabelled = {r["loan_id"] for r in spark.read.parquet(f"{folder}/loan.parquet")
                  .filter("status IS NULL").collect()}
    assert {r["model"] for r in two} == {"logistic", "naive_bayes"}
    assert len({(r["model"], r["Id"]) for r in two}) == len(two)
    assert {r["Id"] for r in two} <= unlabelled
    assert all(r["Predicted"] is None or 0 <= r["Predicted"] <= 1 for r in two)
