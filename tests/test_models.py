"""Classifiers against closed forms, brute force and learnable labels."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerlens.operators import models, neighbours
from ledgerlens.operators.logistic_grid import fit_logistic_grid


def _data(spark, n=160, seed=0):
    # Made-up loans: two features, status mostly set by x1 + x2 > 0.
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 2))
    y = ((x[:, 0] + x[:, 1] + rng.normal(scale=0.3, size=n)) > 0).astype(int)
    rows = [(i, float(a), float(b), int(c)) for i, ((a, b), c) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "loan_id long, x1 double, x2 double, status int"), x, y


def _newton(x, y, w, c):
    xd = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(xd.shape[1])
    reg = np.eye(xd.shape[1])
    reg[0, 0] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xd @ beta))
        g = xd.T @ (w * (p - y)) + reg @ beta / c
        h = xd.T @ (xd * (w * p * (1 - p))[:, None]) + reg / c
        beta = beta - np.linalg.solve(h, g)
    return beta


def test_grid_fit_matches_direct_newton(spark):
    df, x, y = _data(spark)
    folds = df.selectExpr("*", "CAST(loan_id % 4 AS INT) AS fold")
    betas = fit_logistic_grid(folds, ["x1", "x2"], "status", "fold", [(1.0, -1), (0.1, 2)])
    n1 = y.sum()
    w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * (len(y) - n1)))
    assert np.allclose(betas[0], _newton(x, y, w, 1.0), atol=1e-6)
    keep = (np.arange(len(y)) % 4) != 2
    yk = y[keep]
    wk = np.where(yk == 1, len(yk) / (2 * yk.sum()), len(yk) / (2 * (len(yk) - yk.sum())))
    assert np.allclose(betas[1], _newton(x[keep], yk, wk, 0.1), atol=1e-6)


def test_mllib_logistic_matches_penalty_convention(spark):
    df, x, y = _data(spark)
    scored = models.fit_logistic(df, ["x1", "x2"], c=1.0)(df).orderBy("loan_id").collect()
    beta = _newton(x, y, np.ones(len(y)), 1.0)
    expected = 1 / (1 + np.exp(-(beta[0] + x @ beta[1:])))
    assert np.allclose([r["p_paid"] for r in scored], expected, atol=1e-4)


def test_tuned_logistic_picks_a_grid_value_and_scores(spark):
    df, _, y = _data(spark)
    score, c, _ = models.fit_logistic_tuned(df, ["x1", "x2"])
    assert c in models.C_GRID
    pred = models.predict(score(df)).collect()
    acc = np.mean([r["predicted"] == r["status"] for r in pred])
    assert acc > 0.85 and all(0 <= r["p_paid"] <= 1 for r in pred)


def test_gaussian_nb_keeps_small_sample_variances(spark):
    rng = np.random.default_rng(4)
    large, flag = rng.normal(0, 1e5, 200), rng.integers(0, 2, 200)
    y = (rng.random(200) < 0.3 + 0.4 * flag).astype(int)
    df = spark.createDataFrame([(i, float(a), float(b), int(c)) for i, (a, b, c) in enumerate(zip(large, flag, y))],
                               "loan_id long, x1 double, x2 double, status int")
    p = {r["loan_id"]: r["p_paid"] for r in models.fit_gaussian_nb(df, ["x1", "x2"], sample_variance=True)(df).collect()}
    x = np.stack([large, flag], axis=1)
    loglik = [np.log((y == c).mean()) - 0.5 * (np.log(2 * np.pi * x[y == c].var(axis=0, ddof=1))
              + (x - x[y == c].mean(axis=0)) ** 2 / x[y == c].var(axis=0, ddof=1)).sum(axis=1) for c in (0, 1)]
    assert np.allclose([p[i] for i in range(200)], 1 / (1 + np.exp(loglik[0] - loglik[1])), atol=1e-9)


def test_gaussian_nb_closed_form(spark):
    df, x, y = _data(spark)
    p = {r["loan_id"]: r["p_paid"] for r in models.fit_gaussian_nb(df, ["x1", "x2"])(df).collect()}
    var_all = x.var(axis=0).max() * 1e-9

    def loglik(cls):
        xc = x[y == cls]
        m, v = xc.mean(axis=0), xc.var(axis=0) + var_all
        return (math.log(len(xc) / len(x)) - 0.5 * np.log(2 * np.pi * v).sum()
                - ((x - m) ** 2 / (2 * v)).sum(axis=1))

    expected = 1 / (1 + np.exp(loglik(0) - loglik(1)))
    assert np.allclose([p[i] for i in range(len(y))], expected, atol=1e-9)


def test_knn_matches_brute_force_with_ties(spark):
    # Made-up points with exact duplicates so that distance ties occur.
    ref_pts = [(i, float(i % 5), float(i % 3), i % 2) for i in range(40)]
    q_pts = [(100 + i, float(i % 4) + 0.5, float(i % 2), 0) for i in range(9)]
    schema = "loan_id long, a double, b double, status int"
    ref, q = spark.createDataFrame(ref_pts, schema), spark.createDataFrame(q_pts, schema)
    got = {r["loan_id"]: r for r in neighbours.nearest_neighbours(q, ref, ["a", "b"], 5).collect()}
    for key, a, b, _ in q_pts:
        order = sorted(ref_pts, key=lambda r: ((r[1] - a) ** 2 + (r[2] - b) ** 2, r[0]))[:5]
        assert list(got[key]["neighbours"]) == [r[0] for r in order]


def test_exact_knn_searches_every_cell_that_may_hold_a_nearer_row(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 16)
    rng = np.random.default_rng(5)
    # Made-up points on a coarse grid, so that many distances tie across cells; one query lies far away.
    ref_pts = np.round(rng.random((600, 3)) * 8)
    q_pts = np.vstack([np.round(rng.random((60, 3)) * 8) + 0.5, [[90.0, -40.0, 3.0]]])
    schema = "loan_id long, a double, b double, c double, status int"
    ref = spark.createDataFrame([(i, *map(float, p), i % 2) for i, p in enumerate(ref_pts)], schema)
    q = spark.createDataFrame([(i, *map(float, p), None) for i, p in enumerate(q_pts)] + [(99, None, 1.0, 1.0, 1)], schema)
    got = {r["loan_id"]: r for r in neighbours.nearest_neighbours(q, ref, ["a", "b", "c"], 7).collect()}
    assert sorted(got) == list(range(61))
    for i, p in enumerate(q_pts):
        d = np.sqrt(((ref_pts - p) ** 2).sum(1))
        order = np.lexsort((np.arange(600), d))[:7]
        assert list(got[i]["neighbours"]) == order.tolist()
        assert list(got[i]["labels"]) == (order % 2).tolist() and np.allclose(got[i]["distances"], d[order])
    assert neighbours.nearest_neighbours(q, ref.limit(0), ["a", "b", "c"], 7).count() == 0
    assert neighbours.nearest_neighbours(q.limit(0), ref, ["a", "b", "c"], 7).count() == 0


@pytest.mark.parametrize("fit", ["tree", "forest", "pruned"])
def test_trees_learn_a_separable_label(spark, fit):
    df, _, _ = _data(spark, n=200, seed=2)
    if fit == "tree":
        score = models.fit_decision_tree(df, ["x1", "x2"])
    elif fit == "pruned":
        score = models.fit_decision_tree(df, ["x1", "x2"], min_leaf=7, min_gain=0.01)
    else:
        score = models.fit_random_forest(df, ["x1", "x2"], trees=20)
    pred = models.predict(score(df)).collect()
    assert np.mean([r["predicted"] == r["status"] for r in pred]) > 0.85


def test_neural_net_chooses_a_width(spark):
    df, _, _ = _data(spark, n=200, seed=4)
    score, width = models.fit_neural_net(df, ["x1", "x2"], widths=(4, 8), epochs=30)
    assert width in (4, 8)
    pred = models.predict(score(df)).collect()
    assert np.mean([r["predicted"] == r["status"] for r in pred]) > 0.8


def test_approx_neighbours_recall_and_fallback(spark):
    from ledgerlens.operators.neighbours import approx_nearest_neighbours
    rng = np.random.default_rng(9)
    # Made-up points in three dimensions; a few exact duplicates.
    ref_pts = rng.random((300, 3))
    ref_pts[10] = ref_pts[11]
    q_pts = rng.random((40, 3))
    schema = "loan_id long, a double, b double, c double"
    ref = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(ref_pts)], schema)
    q = spark.createDataFrame([(1000 + i, *map(float, p)) for i, p in enumerate(q_pts)], schema)
    got = {r["loan_id"]: r for r in approx_nearest_neighbours(q, ref, ["a", "b", "c"], 5, cells=30,
                                                              probes=3).collect()}
    hits = 0
    for i, p in enumerate(q_pts):
        d = ((ref_pts - p) ** 2).sum(1)
        true = set(np.argsort(d)[:5])
        row = got[1000 + i]
        assert len(row["neighbours"]) == 5
        assert np.allclose(row["distances"], np.sqrt(d[list(row["neighbours"])]))
        hits += len(true & set(row["neighbours"]))
    assert hits / (5 * len(q_pts)) >= 0.9
    # One cell per point and one probe: most rows fall back to the exact search.
    tiny = approx_nearest_neighbours(q, ref, ["a", "b", "c"], 5, cells=300, probes=1).collect()
    assert len(tiny) == 40 and all(len(r["neighbours"]) == 5 for r in tiny)


def test_pruning_collapses_weak_and_small_splits():
    from ledgerlens.operators.models import prune_tree
    # Made-up tree: the root split removes 40 errors; the left child's split removes 1 of 100 rows.
    leaf = lambda a, b: {"counts": [a, b]}
    tree = {"counts": [50.0, 50.0], "feature": 0, "threshold": 0.5,
            "left": {"counts": [45.0, 5.0], "feature": 1, "threshold": 0.2,
                     "left": leaf(30.0, 1.0), "right": leaf(15.0, 4.0)},
            "right": {"counts": [5.0, 45.0], "feature": 1, "threshold": 0.7,
                      "left": leaf(1.0, 5.0), "right": leaf(4.0, 40.0)}}
    pruned = prune_tree(tree, min_split=20, cp=0.01)
    assert "feature" in pruned and "feature" not in pruned["left"] and "feature" not in pruned["right"]
    assert "feature" not in prune_tree(tree, min_split=200, cp=0.01)
    kept = prune_tree(tree, min_split=20, cp=0.0)
    assert "feature" in kept["left"]


def test_pruned_tree_scores_like_its_leaves(spark):
    df, _, _ = _data(spark, n=300, seed=3)
    score = models.fit_pruned_decision_tree(df, ["x1", "x2"])
    pred = models.predict(score(df)).collect()
    assert np.mean([r["predicted"] == r["status"] for r in pred]) > 0.85
    assert all(0 <= r["p_paid"] <= 1 for r in pred)
