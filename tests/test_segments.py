"""PCA and clustering against NumPy and planted clusters."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators import kmeans_batch, segments


@pytest.fixture()
def blobs(spark):
    # Four made-up, well separated groups of 2-D points.
    rng = np.random.default_rng(0)
    centres = np.array([[0, 0], [10, 0], [0, 10], [10, 10]], dtype=float)
    pts = np.vstack([c + rng.normal(scale=0.8, size=(30, 2)) for c in centres])
    truth = np.repeat(np.arange(4), 30)
    rows = [(i, float(a), float(b), int(t)) for i, ((a, b), t) in enumerate(zip(pts, truth))]
    return spark.createDataFrame(rows, "loan_id long, pc1 double, pc2 double, truth int"), pts, truth


def _same_partition(a, b):
    pairs = {}
    for x, y in zip(a, b):
        if pairs.setdefault(x, y) != y:
            return False
    return len(set(pairs.values())) == len(pairs)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(100, 3)) @ np.array([[2, 0.5, 0], [0, 1, 0.3], [0, 0, 0.2]])
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)],
                               "loan_id long, a double, b double, c double")
    got = {r["loan_id"]: (r["pc1"], r["pc2"]) for r in segments.pca_scores(df, ["a", "b", "c"]).collect()}
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    vals, vecs = np.linalg.eigh(np.corrcoef(z.T))
    vecs = vecs[:, np.argsort(vals)[::-1]]
    for k in range(2):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] *= -1
    proj = z @ vecs[:, :2]
    assert np.allclose([got[i] for i in range(100)], proj, atol=1e-8)


def test_kmeans_recovers_blobs_and_obeys_its_laws(blobs):
    df, pts, truth = blobs
    out = {r["loan_id"]: r for r in segments.kmeans_clusters(df, ["pc1", "pc2"], 4, 5).collect()}
    labels = np.array([out[i]["cluster"] for i in range(len(pts))])
    assert _same_partition(labels, truth)
    centres = np.array([pts[labels == c].mean(0) for c in sorted(set(labels))])
    nearest = np.argmin(((pts[:, None, :] - centres[None]) ** 2).sum(2), axis=1)
    assert (np.array(sorted(set(labels)))[nearest] == labels).all()
    wcss = sum(((pts[labels == c] - pts[labels == c].mean(0)) ** 2).sum() for c in set(labels))
    assert math.isclose(out[0]["wcss"], wcss, rel_tol=1e-6)


def _naive_ward(pts, k):
    clusters = [[i] for i in range(len(pts))]
    while len(clusters) > k:
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                a, b = pts[clusters[i]], pts[clusters[j]]
                cost = len(a) * len(b) / (len(a) + len(b)) * ((a.mean(0) - b.mean(0)) ** 2).sum()
                if best is None or cost < best[0]:
                    best = (cost, i, j)
        _, i, j = best
        clusters[i] = clusters[i] + clusters[j]
        del clusters[j]
    labels = np.empty(len(pts), dtype=int)
    for c, members in enumerate(clusters):
        labels[members] = c
    return labels


@pytest.mark.parametrize("few", [1024, 6])
def test_ward_matches_naive_agglomeration(spark, monkeypatch, few):
    monkeypatch.setattr(segments, "WARD_TILE", 10)
    rng = np.random.default_rng(7)
    pts = rng.normal(size=(40, 2))
    pts[3] = pts[8]
    pts[9] = [30, 30]  # far off, and merged early by rounds of partners
    pts[10] = [33, 30]
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)] + [(99, None, 1.0)],
                               "loan_id long, x double, y double")
    out = dict(segments.ward_clusters(df, ["x", "y"], 4, few=few).collect())
    assert set(out) == set(range(40)) and set(out.values()) == {1, 2, 3, 4}
    assert _same_partition([out[i] for i in range(40)], _naive_ward(pts, 4))
    two = df.where("loan_id in (3, 8, 9)")
    assert len(set(dict(segments.ward_clusters(two, ["x", "y"], 4).collect()).values())) == 2
    assert segments.ward_clusters(df.limit(0), ["x", "y"], 4).count() == 0


def _silhouette(pts, labels):
    d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(2))
    s = []
    for i in range(len(pts)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return np.array(s)


@pytest.mark.parametrize("tile_rows", [16384, 9])
def test_silhouette_exact_and_sampled(blobs, monkeypatch, tile_rows):
    monkeypatch.setattr(segments, "SILHOUETTE_TILE", tile_rows)
    df, pts, truth = blobs
    # One point moved into its own cluster: a singleton scores 0.
    truth = truth.copy()
    truth[0] = 9
    labelled = df.drop("truth").join(
        df.sparkSession.createDataFrame([(i, int(t)) for i, t in enumerate(truth)], "loan_id long, truth int"),
        "loan_id")
    got = {r["loan_id"]: r["s"] for r in segments.silhouette(labelled, ["pc1", "pc2"], "truth").collect()}
    expected = _silhouette(pts, truth)
    assert np.allclose([got[i] for i in range(len(pts))], expected, atol=1e-9)
    est = segments.silhouette_sampled(labelled, ["pc1", "pc2"], "truth", sample=60).first()
    assert est["sampled"] == 60 and abs(est["silhouette"] - expected.mean()) <= 0.05


def test_kmeans_starts_are_distinct_points_whatever_the_partitions(blobs):
    df, _, _ = blobs
    rows = df.union(df.limit(5)).withColumnRenamed("loan_id", "_key")  # made-up copies of some points
    found = [kmeans_batch._starts(rows.repartition(n), ["pc1", "pc2"], [(4, 1), (2, 9), (6, 3)]) for n in (1, 5)]
    assert all(np.array_equal(a, b) for a, b in zip(*found))
    assert [len(np.unique(c, axis=0)) for c in found[0]] == [4, 2, 6]


def test_tiles_are_compared_a_few_rows_at_a_time(monkeypatch):
    sizes, distances = [], segments.squared_distances
    monkeypatch.setattr(segments, "squared_distances", lambda q, r: sizes.append(len(q)) or distances(q, r))
    points = pd.DataFrame({"_key": range(600), "_c": [i % 3 for i in range(600)], "_w": 1, "a": [i ** 0.5 for i in range(600)]})
    assert len(segments._distance_sums(["a"])(points, points)) == 1800
    assert len(segments._cheapest_partner(["a"])(points, points)) == 600
    assert max(sizes) <= segments.CACHED_ROWS and sum(sizes) == 1200


def test_two_tiles_are_compared_once_for_both(monkeypatch):
    rng = np.random.default_rng(3)
    # Made-up points on a coarse grid, so that many distances are equal.
    points = pd.DataFrame({"_key": rng.permutation(90), "_c": rng.integers(0, 3, 90), "_w": rng.integers(1, 3, 90),
                           "a": rng.integers(0, 6, 90) / 2, "b": rng.integers(0, 6, 90) / 2})
    left, right = points[:50], points[50:]
    compared, distances = [], segments.squared_distances
    monkeypatch.setattr(segments, "squared_distances", lambda q, r: compared.append(len(q) * len(r)) or distances(q, r))
    for compare, by in ((segments._distance_sums, ["_q", "_c"]), (segments._cheapest_partner, ["_key"])):
        alone = compare(["a", "b"])
        expected = pd.concat([alone(left, right), alone(right, left)])
        compared.clear()
        found = segments._each_pair_once(compare, ["a", "b"])((0, 1), left, right)
        assert sum(compared) == len(left) * len(right)
        pd.testing.assert_frame_equal(*(x.sort_values(by).reset_index(drop=True) for x in (found, expected)))
