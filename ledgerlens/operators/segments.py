"""Principal components and clustering of loans.

PCA: the correlation matrix comes from one distributed pass of ``covar_samp``
aggregates over standardised columns; only that (features x features) matrix
is decomposed on the driver, as MLlib's own PCA does.

Ward: clusters that are each other's cheapest partner merge together in rounds, found
by comparing tiles of clusters in groups of their own.  The work grows with the square
of the number of distinct points; no row but a bounded rest of clusters leaves Spark.

Silhouette: the exact value needs every pairwise distance.  Points are dealt into
tiles of bounded size, every pair of tiles is compared once in a group of its own, and
only (point, cluster) sums leave the group.  The work grows with the square of the
number of points; ``silhouette_sampled`` measures a bounded seeded sample against
all points instead.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.kmeans_batch import assign, lloyd_runs
from ledgerlens.operators.neighbours import chunks, squared_distances, tile
from ledgerlens.operators.prep import uniform_hash
from ledgerlens.session import checkpoint_dir, run_dir

from ledgerlens.session import ship_by_value

ship_by_value(__name__)

# Clusters that the driver merges once no more are left, and clusters of a tile before that.
WARD_FEW, WARD_TILE = 1024, 8192
# Points of a tile whose distances to another tile are summed in one group, on average.
SILHOUETTE_TILE = 4096
# Points compared with a tile at once: their distances stay in the processor's cache.
CACHED_ROWS = 16


def standardize_sample(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, dict]:
    """Centre each column on its mean and divide by its sample standard deviation."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                 *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]).first()
    stats = {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}
    exprs = {}
    for c, (m, s) in stats.items():
        x = F.col(c).cast("double")
        exprs[c] = (x - F.lit(m)) / F.lit(s) if s else x - F.lit(m if m is not None else 0.0)
    return df.withColumns(exprs), stats


def correlation_eigen(z: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors (columns) of the covariance of ``z``.

    Each vector is signed so that its entry of largest absolute value is positive.
    """
    d = len(cols)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    row = z.agg(*[F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((d, d))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    for k in range(d):
        if vectors[np.argmax(np.abs(vectors[:, k])), k] < 0:
            vectors[:, k] = -vectors[:, k]
    return values, vectors


def project(z: DataFrame, cols: Sequence[str], vectors: np.ndarray, k: int,
            prefix: str = "pc") -> DataFrame:
    """Add ``pc1 .. pck``: dot products of the rows with the first k components."""
    exprs = {}
    for j in range(k):
        e = F.lit(0.0)
        for i, c in enumerate(cols):
            e = e + F.col(c) * F.lit(float(vectors[i, j]))
        exprs[f"{prefix}{j + 1}"] = e
    return z.withColumns(exprs)


def pca_scores(df: DataFrame, cols: Sequence[str], key: str = "loan_id", k: int = 2) -> DataFrame:
    """``(key, pc1 .. pck)`` of the standardised columns (correlation-matrix PCA)."""
    rows = df.na.drop(subset=list(cols))
    z, _ = standardize_sample(rows, cols)
    _, vectors = correlation_eigen(z, cols)
    return project(z, cols, vectors, k).select(key, *[f"pc{j + 1}" for j in range(k)])


def pca_by_variance(df: DataFrame, cols: Sequence[str], target: float = 0.8) -> DataFrame:
    """Variance, share and running share per component; ``kept`` up to the first reaching ``target``."""
    rows = df.na.drop(subset=list(cols))
    z, _ = standardize_sample(rows, cols)
    values, _ = correlation_eigen(z, cols)
    spark = df.sparkSession
    table = spark.createDataFrame([(k + 1, float(v)) for k, v in enumerate(values)],
                                  "k int, variance double")
    # One row per component: a window over a table as long as the feature list.
    upto = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = float(values.sum())
    shares = table.withColumn("share", F.col("variance") / F.lit(total)) \
        .withColumn("cumulative", F.sum("share").over(upto))
    first = shares.filter(F.col("cumulative") >= target - 1e-12).agg(F.min("k")).first()[0]
    first = first if first is not None else len(values)
    return shares.withColumn("kept", F.col("k") <= F.lit(first))


def components_for(train: DataFrame, cols: Sequence[str], target: float = 0.8):
    """Fit on ``train``: standardisation, components and how many reach ``target`` of variance.

    Returns a function adding ``pc1 .. pcK`` to any DataFrame with ``cols``.
    """
    z, stats = standardize_sample(train.na.drop(subset=list(cols)), cols)
    values, vectors = correlation_eigen(z, cols)
    cumulative = np.cumsum(values) / values.sum()
    keep = int(np.argmax(cumulative >= target - 1e-12)) + 1

    def transform(df: DataFrame) -> DataFrame:
        exprs = {}
        for j in range(keep):
            e = F.lit(0.0)
            for i, c in enumerate(cols):
                m, s = stats[c]
                zc = (F.col(c).cast("double") - F.lit(m)) / F.lit(s) if s else F.col(c) - F.lit(m)
                e = e + zc * F.lit(float(vectors[i, j]))
            exprs[f"pc{j + 1}"] = e
        return df.withColumns(exprs)

    return transform, [f"pc{j + 1}" for j in range(keep)]


def kmeans_best(points: DataFrame, cols: Sequence[str], k: int, starts: int = 25,
                seed: int = 1, key: str = "loan_id"):
    """Lowest within-cluster sum of squares over ``starts`` seeded runs: ``(centres, wcss)``.

    Runs that left a cluster empty are only kept when no run fills all k.
    """
    runs = lloyd_runs(points, cols, [(k, seed + s) for s in range(starts)], key)
    full = [r for r in runs if len(r["centres"]) == k and (r["sizes"] > 0).all()]
    best = min(full or runs, key=lambda r: (r["cost"], r["seed"]))
    return best["centres"], best["cost"]


def kmeans_clusters(points: DataFrame, cols: Sequence[str], k: int = 4, starts: int = 25,
                    key: str = "loan_id", seed: int = 1) -> DataFrame:
    """``(key, cluster 1..k, wcss)`` of the best of ``starts`` k-means runs."""
    centres, cost = kmeans_best(points, cols, k, starts, seed, key)
    labelled = assign(points.na.drop(subset=list(cols)), list(cols), centres)
    return labelled.select(key, F.col("cluster").cast("int"), F.lit(cost).alias("wcss"))


def total_sum_of_squares(points: DataFrame, cols: Sequence[str]) -> float:
    """Sum of squared distances to the mean, i.e. n times the summed population variances."""
    row = points.agg(F.count(F.lit(1)).alias("n"), *[F.var_pop(c).alias(c) for c in cols]).first()
    return float(row["n"] * sum((row[c] or 0.0) for c in cols))


def elbow_curve(points: DataFrame, cols: Sequence[str], ks: Sequence[int] = range(1, 11),
                starts: int = 10, seed: int = 1, key: str = "loan_id") -> DataFrame:
    """``(k, wcss, delta)``: best within-cluster sum of squares per k and its change from k - 1.

    k = 1 is the total sum of squares about the mean; all other (k, start)
    runs advance together (``kmeans_batch``).
    """
    fitted = [k for k in ks if k > 1]
    runs = lloyd_runs(points, cols, [(k, seed + s) for k in fitted for s in range(starts)], key)
    best = {k: min(r["cost"] for r in runs if r["k"] == k) for k in fitted}
    rows = [(int(k), total_sum_of_squares(points, cols) if k == 1 else best[k]) for k in ks]
    table = points.sparkSession.createDataFrame(rows, "k int, wcss double")
    # One row per k tried: a window over a table as long as the list of k.
    prev = F.lag("wcss").over(Window.orderBy("k"))
    return table.withColumn("delta", F.coalesce(F.col("wcss") - prev, F.lit(0.0)))


def _written(df: DataFrame) -> DataFrame:
    """Write to the shared folder and read back, so that plans stay small over many rounds."""
    path = run_dir(df.sparkSession, "ward")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _merge_costs(a: pd.DataFrame, b: pd.DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Increase of the within-cluster sum of squares if a cluster of ``a`` joined one of ``b``."""
    a_size, b_size = a["_w"].to_numpy(np.float64)[:, None], b["_w"].to_numpy(np.float64)[None, :]
    return a_size * b_size / (a_size + b_size) * squared_distances(
        a[list(cols)].to_numpy(np.float64), b[list(cols)].to_numpy(np.float64))


def _cheapest_partner(cols: Sequence[str], both: bool = False):
    """For each cluster of a tile, the one of another tile that it joins at the least cost.

    With ``both``, the other tile's clusters get theirs from the same costs.
    """
    def run(ref: pd.DataFrame, qry: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        ref, qry = ref.sort_values("_key"), qry.sort_values("_key")  # of equal costs, the smallest key counts
        keys = ref["_key"].to_numpy(np.int64)
        least, partner = np.full(len(ref), np.inf), np.zeros(len(ref), np.int64)
        for part in chunks(qry, CACHED_ROWS) if len(ref) else ():
            own = part["_key"].to_numpy(np.int64)
            cost = _merge_costs(part, ref, cols)
            if not both:
                cost[own[:, None] == keys] = np.inf
            best = cost.argmin(axis=1)
            found.append((own, keys[best], cost[np.arange(len(own)), best]))
            if both:
                lowest = cost.min(axis=0)
                better = np.flatnonzero(lowest < least)
                least[better], partner[better] = lowest[better], own[cost[:, better].argmin(axis=0)]
        if both:
            found.append((keys, partner, least))
        out = pd.DataFrame(dict(zip(("_key", "_other", "_cost"), map(np.concatenate, zip(*found)))))
        return out[np.isfinite(out["_cost"])]
    return run


def _each_pair_once(compare, cols: Sequence[str]):
    """Compare a tile with itself, or two tiles for both of them."""
    alone, both = compare(cols), compare(cols, both=True)

    def run(key: tuple, ref: pd.DataFrame, qry: pd.DataFrame) -> pd.DataFrame:
        return (alone if key[0] == key[1] else both)(ref, qry)
    return run


def _tile_pairs(ref: DataFrame, qry: DataFrame, ref_tiles: int, qry_tiles: int, once: bool):
    """Every tile of ``ref`` beside every tile of ``qry``; ``once``: each two tiles of the same rows in one order only."""
    def beside(rows: DataFrame, own: str, own_tiles: int, other: str, tiles: int) -> DataFrame:
        rows = (rows.withColumn(own, tile(F.lit(own_tiles)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))))
        return rows.where("_rt <= _qt") if once else rows

    return (beside(ref, "_rt", ref_tiles, "_qt", qry_tiles).groupBy("_rt", "_qt")
            .cogroup(beside(qry, "_qt", qry_tiles, "_rt", ref_tiles).groupBy("_rt", "_qt")))


def _merge_partners(units: DataFrame, n: int, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Merge every two clusters that are each other's cheapest partner.

    Returns the clusters after it, and the merges ``(_child, _key, _h)``: the
    cluster ``_child`` went into ``_key`` at height ``_h``.
    """
    tiles = max(1, -(-n // WARD_TILE))
    best = (_tile_pairs(units, units, tiles, tiles, True)
            .applyInPandas(_each_pair_once(_cheapest_partner, cols), "_key long, _other long, _cost double")
            .groupBy("_key").agg(F.min(F.struct("_cost", "_other")).alias("_b"))
            .select("_key", "_b._other", "_b._cost"))
    best = _written(best)
    back = best.select(F.col("_other").alias("_key"), F.col("_key").alias("_other"))
    pairs = _written(best.where("_key < _other").join(back, ["_key", "_other"]).select(
        F.col("_other").alias("_key"), F.col("_key").alias("_into"), "_cost"))
    merged = _written(units.join(pairs, "_key", "left")
                      .groupBy(F.coalesce("_into", "_key").alias("_key"))
                      .agg(*[(F.sum(F.col(c) * F.col("_w")) / F.sum("_w")).alias(c) for c in cols],
                           F.sum("_w").alias("_w"), F.max(F.greatest("_h", "_cost")).alias("_h")))
    merges = _written(pairs.select(F.col("_key").alias("_child"), F.col("_into").alias("_key"))
                      .join(merged.select("_key", "_h"), "_key"))
    return merged, merges


def ward_merges(units: pd.DataFrame, cols: Sequence[str]) -> list[tuple[int, int, float]]:
    """All merges ``(child, into, height)`` of a few weighted clusters, down to a single one.

    Costs are kept up to date with the Lance-Williams recurrence.
    """
    keys, size = units["_key"].tolist(), units["_w"].to_numpy(np.float64).copy()
    height = units["_h"].to_numpy(np.float64).copy()
    cost = _merge_costs(units, units, cols)
    np.fill_diagonal(cost, np.inf)
    merges = []
    for _ in range(len(keys) - 1):
        a, b = sorted(divmod(int(np.argmin(cost)), len(keys)))
        lowest = cost[a, b]
        merged = ((size[a] + size) * cost[a] + (size[b] + size) * cost[b] - size * lowest) / (size[a] + size[b] + size)
        merged[~np.isfinite(cost[a]) | ~np.isfinite(cost[b])] = np.inf
        cost[a, :] = cost[:, a] = merged
        cost[b, :] = cost[:, b] = np.inf
        size[a] += size[b]
        height[a] = max(lowest, height[a], height[b])
        merges.append((keys[b], keys[a], float(height[a])))
    return merges


def ward_clusters(points: DataFrame, cols: Sequence[str], k: int = 4, key: str = "loan_id",
                  few: int = WARD_FEW) -> DataFrame:
    """``(key, cluster 1..k)`` by Euclidean Ward, the same hierarchy at every size.

    Equal points start as one cluster.  Each round merges all pairs of clusters that
    are each other's cheapest partner, which Ward's criterion allows in any order;
    once at most ``few`` clusters are left, the driver merges those.  The k - 1
    highest merges are then undone.  With fewer than k distinct points each is a
    cluster; rows with a NULL coordinate are left out.
    """
    spark = points.sparkSession
    cols = list(cols)
    # Rows are matched to their first cluster by coordinates, so both must come from
    # one written copy (recomputed floating-point values could differ in the last bit).
    points = points.select(F.col(key), *[F.col(c).cast("double") for c in cols]).na.drop(subset=cols)
    points = _written(points)
    first = _written(points.groupBy(*cols).agg(
        F.min(F.col(key).cast("long")).alias("_key"), F.count(F.lit(1)).alias("_w"), F.lit(0.0).alias("_h")))
    units, rounds, highest = first, [], []
    while (n := units.count()) > few:
        units, merges = _merge_partners(units, n, cols)
        rounds.append(merges)
        highest += [(r["_h"], len(rounds), r["_child"])
                    for r in merges.orderBy(F.desc("_h"), "_child").limit(k - 1).collect()]
    left = units.toPandas()
    last = ward_merges(left, cols)
    highest += [(height, len(rounds) + 1 + i, child) for i, (child, _, height) in enumerate(last)]
    undone = {child for _, _, child in sorted(highest, reverse=True)[:k - 1]}
    root = set(left["_key"]) - {child for child, _, _ in last}
    number = {unit: i + 1 for i, unit in enumerate(sorted(root | undone))}
    label = {unit: number[unit] for unit in root}
    for child, into, _ in reversed(last):
        label[child] = number.get(child, label[into])
    # Down the hierarchy: a merged cluster has the label of the one it went into.
    labels = spark.createDataFrame([(int(u), c) for u, c in label.items()], "_key long, cluster int")
    own = F.create_map(*[F.lit(int(x)) for pair in number.items() for x in pair]) if number else F.lit(None)
    for merges in reversed(rounds):
        labels = _written(labels.unionByName(merges.join(labels, "_key").select(
            F.col("_child").alias("_key"),
            F.coalesce(F.try_element_at(own, F.col("_child")), "cluster").cast("int").alias("cluster"))))
    return points.join(first.select("_key", *cols).join(labels, "_key").drop("_key"), cols).select(key, "cluster")


def _distance_sums(cols: Sequence[str], both: bool = False):
    """Distances from each query row of a tile to the points of another, summed by cluster.

    With ``both``, the other tile's points get their sums from the same distances.
    """
    def table(keys: np.ndarray, names: np.ndarray, sizes: np.ndarray, total: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"_q": np.repeat(keys, len(names)), "_c": np.tile(names, len(keys)), "_sum": total.ravel(),
                             "_n": np.tile(sizes.astype(np.int64), len(keys))})

    def members(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        names, place = np.unique(rows["_c"].to_numpy(np.int64), return_inverse=True)
        return names, np.eye(len(names))[place]

    def run(ref: pd.DataFrame, qry: pd.DataFrame) -> pd.DataFrame:
        if not len(ref) or not len(qry):
            return table(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0))
        r_mat, q_mat = (rows[list(cols)].to_numpy(np.float64) for rows in (ref, qry))
        r_names, r_member = members(ref)
        q_names, q_member = members(qry) if both else (None, None)
        sums, back = np.empty((len(qry), len(r_names))), 0.0
        for at in range(0, len(q_mat), CACHED_ROWS):
            part = slice(at, at + CACHED_ROWS)
            distance = np.sqrt(squared_distances(q_mat[part], r_mat))
            sums[part] = distance @ r_member
            if both:
                back = back + q_member[part].T @ distance
        out = table(qry["_key"].to_numpy(np.int64), r_names, r_member.sum(axis=0), sums)
        return pd.concat([out, table(ref["_key"].to_numpy(np.int64), q_names, q_member.sum(axis=0), back.T)]) if both else out
    return run


def _silhouettes_of(points: DataFrame, queries: DataFrame | None, cols: Sequence[str], clusters: Sequence[str],
                    key: str) -> list[DataFrame]:
    """For each clustering, per query point: its cluster and s = (b - a) / max(a, b), measured against all points.

    Distances are summed by the points' clusters in all clusterings at once.  Without
    ``queries``, all points are asked, and each two tiles are compared once.
    """
    cols, clusters = list(cols), list(clusters)
    checkpoint_dir(points.sparkSession)

    def kept(rows: DataFrame) -> DataFrame:
        labels = [F.col(c).cast("long").alias(f"_own{i}") for i, c in enumerate(clusters)]
        rows = rows.select(F.col(key).alias("_key"), *labels, *[F.col(c).cast("double").alias(c) for c in cols])
        return rows.withColumn("_c", F.xxhash64(*[f"_own{i}" for i in range(len(clusters))])).checkpoint()

    ref = kept(points)
    qry = ref if queries is None else kept(queries)
    ref_tiles, qry_tiles = (max(1, -(-side.count() // SILHOUETTE_TILE)) for side in (ref, qry))
    compare = _distance_sums(cols) if queries is not None else _each_pair_once(_distance_sums, cols)
    sums = (_tile_pairs(ref.select("_key", "_c", *cols), qry.select("_key", "_c", *cols), ref_tiles, qry_tiles, queries is None)
            .applyInPandas(compare, "_q long, _c long, _sum double, _n long")
            .groupBy("_q", "_c").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")))
    if len(clusters) > 1:
        sums = sums.checkpoint()
    return [_scores_of(sums, ref, qry, f"_own{i}", c, key) for i, c in enumerate(clusters)]


def _scores_of(sums: DataFrame, ref: DataFrame, qry: DataFrame, label: str, cluster: str, key: str) -> DataFrame:
    """Silhouettes of one clustering from the distances summed by the clusters of all."""
    names = ref.select("_c", F.col(label).alias("_in")).distinct()
    per = (sums.join(F.broadcast(names), "_c").groupBy("_q", "_in")
           .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")))
    joined = per.join(qry.select(F.col("_key").alias("_q"), F.col(label).alias("_own")), "_q")
    scores = joined.groupBy("_q", "_own").agg(
        F.max(F.when(F.col("_in") == F.col("_own"), F.col("_n"))).alias("_n_own"),
        F.max(F.when(F.col("_in") == F.col("_own"), F.col("_sum"))).alias("_s_own"),
        F.min(F.when(F.col("_in") != F.col("_own"), F.col("_sum") / F.col("_n"))).alias("_b"))
    a = F.col("_s_own") / (F.col("_n_own") - 1)
    top = F.greatest(a, F.col("_b"))
    s = F.when((F.col("_n_own") <= 1) | F.col("_b").isNull() | (top == 0), F.lit(0.0)) \
        .otherwise((F.col("_b") - a) / top)
    return scores.select(F.col("_q").alias(key), F.col("_own").alias(cluster), s.alias("s"))


def silhouettes(points: DataFrame, cols: Sequence[str], clusters: Sequence[str], key: str = "loan_id") -> list[DataFrame]:
    """Exact per-point silhouettes ``(key, cluster, s)`` of several clusterings, from one comparison of all pairs."""
    return _silhouettes_of(points, None, cols, clusters, key)


def silhouette(points: DataFrame, cols: Sequence[str], cluster: str, key: str = "loan_id") -> DataFrame:
    """Exact per-point silhouette ``(key, cluster, s)`` over all pairs of points."""
    return silhouettes(points, cols, [cluster], key)[0]


def silhouette_sampled(points: DataFrame, cols: Sequence[str], cluster: str, key: str = "loan_id",
                       sample: int = 4096, seed: int = 11) -> DataFrame:
    """Mean silhouette estimated from at most ``sample`` seeded points, each measured against all points.

    With no more than ``sample`` points every point is used and the value is exact.
    """
    chosen = points.withColumn("_u", uniform_hash(seed, key)).orderBy("_u", key).limit(sample) \
        .drop("_u")
    per = _silhouettes_of(points, chosen, cols, [cluster], key)[0]
    return per.agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("sampled"))
