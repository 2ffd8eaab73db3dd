"""Trees with pure leaves and networks trained in batches, on made-up rows."""

from __future__ import annotations

import numpy as np

from ledgerlens.operators import forest, models
from ledgerlens.operators.forest import grow_random
from ledgerlens.operators.full_tree import fit_full_tree, grow
from ledgerlens.operators.network import network_scores, train_networks
from ledgerlens.plans import model_jobs

SCHEMA = "loan_id long, a double, b double, status int"


def shares(scored) -> dict:
    return {r["loan_id"]: r["p_paid"] for r in scored.collect()}


def test_random_labels_end_in_pure_leaves(spark):
    rng = np.random.default_rng(1)
    rows = [(i, float(a), float(b), int(y)) for i, (a, b, y) in
            enumerate(zip(rng.random(6000), rng.random(6000), rng.integers(0, 2, 6000)))]
    df = spark.createDataFrame(rows, SCHEMA)
    got = shares(fit_full_tree(df, ["a", "b"], max_depth=200)(df))
    assert got == {i: float(y) for i, _, _, y in rows}


def test_large_nodes_are_split_like_small_ones(spark):
    rng = np.random.default_rng(2)
    # Made-up points on a coarse grid: many ties, and alike rows with both labels.
    points = np.round(rng.random((900, 2)) * 12)
    labels = ((points.sum(axis=1) % 3 == 0) ^ (rng.random(900) < 0.1)).astype(int)
    rows = [(i, float(a), float(b), int(y)) for i, ((a, b), y) in enumerate(zip(points, labels))]
    df = spark.createDataFrame([*rows, (9000, None, 1.0, 1)], SCHEMA)
    tree = grow(points, labels, 30)
    expected = dict(enumerate(np.array(tree.share)[tree.leaves(points)].tolist()))
    for task_rows in (200_000, 150):
        assert shares(fit_full_tree(df, ["a", "b"], task_rows=task_rows)(df)) == expected
    assert set(shares(fit_full_tree(df.limit(0), ["a", "b"])(df)).values()) == {None}


def test_networks_need_their_batches(spark):
    rng = np.random.default_rng(3)
    points = rng.uniform(-1.7, 1.7, (3000, 2))
    labels = (np.sin(3 * points[:, 0]) * np.sin(3 * points[:, 1]) > 0).astype(int)
    rows = spark.createDataFrame([(i, p.tolist(), int(y)) for i, (p, y) in enumerate(zip(points, labels))],
                                 "key long, x array<double>, y int")

    def accuracy(**settings) -> float:
        networks = train_networks(rows, (64,), **settings)
        scored = rows.select("y", network_scores(networks, "x")[0].alias("p")).collect()
        return float(np.mean([(r["p"] > 0.5) == (r["y"] == 1) for r in scored]))

    assert accuracy(epochs=50, batch=100) > 0.92
    assert accuracy(epochs=50, batch=3000) < 0.88
    assert accuracy(epochs=50, batch=100, shard_rows=1000) > 0.85


def test_tree_and_network_jobs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    _, test = model_jobs.split_model_table(spark, folder)
    loans = {r["loan_id"] for r in test.select("loan_id").collect()}
    for job in (model_jobs.decision_tree, model_jobs.neural_net):
        rows = job(spark, folder).collect()
        assert len(rows) == len(loans) and {r["loan_id"] for r in rows} == loans
        assert all(0 <= r["p_paid"] <= 1 and r["predicted"] == int(r["p_paid"] > 0.5) for r in rows)
    assert {r["width"] for r in rows} <= set(models.WIDTHS)


def test_forest_trees_have_pure_leaves_and_random_features():
    rng = np.random.default_rng(6)
    points, labels = np.round(rng.random((2000, 3)), 2), rng.integers(0, 2, 2000).astype(float)
    alike = {tuple(p) for p in points[labels == 0]} & {tuple(p) for p in points[labels == 1]}
    weight = rng.integers(0, 3, 2000).astype(float)
    trees = [grow_random(points, labels, weight, 1, 200, np.random.default_rng(i)) for i in range(20)]
    clear = (weight > 0) & np.array([tuple(p) not in alike for p in points])
    for tree in trees:
        assert (tree.share[tree.leaves(points[clear])] == labels[clear]).all()
    assert {int(tree.feature[0]) for tree in trees} == {0, 1, 2}
    # With every feature tried and every row counted once, it is the plain Gini tree.
    plain, same = grow(points, labels, 4), grow_random(points, labels, np.ones(2000), 3, 4, rng)
    assert np.allclose(np.array(plain.share)[plain.leaves(points)], same.share[same.leaves(points)])


def test_forest_is_grown_and_asked_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(7)
    rows = [(i, float(a), float(b), int(a + b > 1)) for i, (a, b) in enumerate(rng.random((500, 2)))]
    df = spark.createDataFrame([*rows, (7, 0.1, 0.1, 0), (900, None, 1.0, 1)], SCHEMA)
    monkeypatch.setattr(forest, "SCORED_ROWS", 100)
    scored = forest.fit_forest(df, ["a", "b"], trees=12)(df).collect()
    assert len(scored) == 501 and np.mean([(r["p_paid"] > 0.5) == r["status"] for r in scored]) > 0.95
    again = forest.fit_forest(df.repartition(7), ["a", "b"], trees=12)(df)
    assert shares(again) == {r["loan_id"]: r["p_paid"] for r in scored}
