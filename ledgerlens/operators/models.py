"""Repayment classifiers: fit on training rows, score other rows.

Every ``fit_*`` returns a scorer: a function from a DataFrame of rows (with
the feature columns) to the same rows plus ``p_paid``, the model's
probability of status 1 (repaid).  ``predict`` then adds ``predicted``
(1 only when p_paid > 0.5).  Fits run as MLlib jobs or built-in aggregates on
the executors; what reaches the driver is a fixed number of parameters per
feature and class.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.offers import threshold_label
from ledgerlens.operators import prep
from ledgerlens.operators.forest import fit_forest
from ledgerlens.operators.logistic_grid import fit_logistic_grid, probability_column
from ledgerlens.operators.network import network_scores, train_networks

Scorer = Callable[[DataFrame], DataFrame]

# Inverse regularisation strengths tried by the tuned logistic model.
C_GRID = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
# Hidden widths tried by the neural network (second layer is half as wide).
WIDTHS = tuple(range(100, 951, 50))
# Candidate thresholds for each feature and node; a column with fewer distinct values has them all.
TREE_BINS = 1024


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Add the feature vector; rows with a NULL feature are kept with a NULL vector."""
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    vec = VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(
        df.withColumns({c: F.col(c).cast("double") for c in cols}))
    return vec.withColumn(out, F.when(complete, F.col(out)))


def _mllib_scorer(model, cols: Sequence[str], positive_index: int = 1) -> Scorer:
    def score(df: DataFrame) -> DataFrame:
        complete = assemble(df, cols).filter(F.col("features").isNotNull())
        scored = model.transform(complete).withColumn(
            "p_paid", vector_to_array("probability")[positive_index])
        keep = [c for c in df.columns]
        return scored.select(*keep, "p_paid")
    return score


def predict(scored: DataFrame, key: str = "loan_id", label: str = "status") -> DataFrame:
    """``(key, label, p_paid, predicted)``."""
    return scored.select(key, label, F.col("p_paid").cast("double").alias("p_paid"),
                         threshold_label("p_paid").alias("predicted"))


def _logistic(data: DataFrame, label: str, c: float, weight: str | None, total_weight: float,
              max_iter: int = 1000):
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter, tol=1e-6,
                            regParam=1.0 / (c * total_weight), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True)
    if weight:
        lr = lr.setWeightCol(weight)
    return lr.fit(data)


def fit_logistic(train: DataFrame, cols: Sequence[str], label: str = "status", c: float = 1.0,
                 weight: str | None = None) -> Scorer:
    """L2-penalised logistic regression minimising summed (weighted) log-loss + |w|^2 / (2C).

    MLlib minimises the mean loss plus regParam / 2 |w|^2, so regParam is
    1 / (C * sum of weights).
    """
    data = assemble(train, cols).filter(F.col("features").isNotNull())
    total = data.agg(F.sum(F.col(weight)) if weight else F.count(F.lit(1))).first()[0]
    model = _logistic(data.select("features", label, *([weight] if weight else [])),
                      label, c, weight, float(total))
    return _mllib_scorer(model, cols)


def tune_logistic(train: DataFrame, cols: Sequence[str], label: str = "status",
                  key: str = "loan_id", grid: Sequence[float] = C_GRID, folds: int = 5,
                  seed: int = 0) -> float:
    """C with the best mean accuracy over stratified folds of ``train``; smallest C on ties.

    Each fold's model gets balanced class weights from its own training rows.
    All (fold, C) models are fitted together (``logistic_grid``), and their
    held-out accuracies come from one aggregate.
    """
    folded = prep.stratified_folds(train.na.drop(subset=[*cols, label]), label, key, seed, folds)
    folded = folded.select(key, label, "fold", *[F.col(c).cast("double") for c in cols])
    n_folds = min(folds, int(folded.agg(F.max("fold")).first()[0]) + 1)
    tasks = [(c, k) for c in grid for k in range(n_folds)]
    betas = fit_logistic_grid(folded, cols, label, "fold", tasks)
    hits = []
    for j, (c, k) in enumerate(tasks):
        hit = (threshold_label(probability_column(betas[j], cols)) == F.col(label)).cast("double")
        hits.append(F.avg(F.when(F.col("fold") == k, hit)).alias(f"a{j}"))
    acc = folded.agg(*hits).first()
    means = {c: sum(acc[f"a{j}"] or 0.0 for j, (cc, _) in enumerate(tasks) if cc == c) / n_folds
             for c in grid}
    best = max(means.values())
    return min(c for c in grid if means[c] == best)


def fit_logistic_tuned(train: DataFrame, cols: Sequence[str], label: str = "status",
                       key: str = "loan_id", grid: Sequence[float] = C_GRID,
                       folds: int = 5) -> tuple[Scorer, float, dict]:
    """The main repayment model: min-max scaling, balanced weights, C tuned by CV.

    The refit on all training rows uses the same Newton solver as the
    cross-validation (balanced weights from all training rows), and scoring
    is a built-in column expression: no Python on the scoring path.
    Returns the scorer (which applies the training bounds itself), the chosen
    C and the fitted bounds.
    """
    bounds = prep.fit_minmax(train, cols)
    scaled = prep.apply_minmax(train, bounds).na.drop(subset=[*cols, label])
    c = tune_logistic(scaled, cols, label, key, grid, folds)
    everything = scaled.select(*cols, label, F.lit(-1).alias("_fold"))
    beta = fit_logistic_grid(everything, cols, label, "_fold", [(c, 0)])[0]
    p_paid = probability_column(beta, cols)

    def score(df: DataFrame) -> DataFrame:
        scaled_rows = prep.apply_minmax(df.select(key, *cols), bounds)
        scored = scaled_rows.select(key, p_paid.alias("p_paid"))
        return df.join(scored, key, "left")

    return score, c, bounds


def fit_standardized_logistic(train: DataFrame, cols: Sequence[str], label: str = "status",
                              key: str = "loan_id", c: float = 1.0) -> Scorer:
    """Logistic regression, C = 1 by default, on features standardised with training statistics."""
    stats = prep.fit_standard(train, cols)
    inner = fit_logistic(prep.apply_standard(train, stats), cols, label, c)

    def score(df: DataFrame) -> DataFrame:
        scored = inner(prep.apply_standard(df, stats)).select(key, "p_paid")
        return df.join(scored, key, "left")

    return score


def fit_gaussian_nb(train: DataFrame, cols: Sequence[str], label: str = "status",
                    sample_variance: bool = False, smoothing: float = 1e-9) -> Scorer:
    """Gaussian naive Bayes: per class a prior and, per feature, a mean and a variance.

    Variances are population ones, each plus ``smoothing`` times the largest
    feature variance of the training rows.  With ``sample_variance`` they are
    sample ones as they stand; only a variance of 0 is replaced by that amount,
    which keeps a class with a constant feature finite.
    """
    var = F.var_samp if sample_variance else F.var_pop
    rows = train.na.drop(subset=[*cols, label])
    per_class = rows.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"m_{c}") for c in cols],
        *[var(c).alias(f"v_{c}") for c in cols]).collect()
    overall = rows.agg(*[F.var_pop(c).alias(c) for c in cols]).first()
    eps = smoothing * max([overall[c] or 0.0 for c in cols] + [0.0])
    eps = eps if eps > 0 else smoothing
    total = sum(r["_n"] for r in per_class)

    def variance(v: float) -> float:
        return v if sample_variance and v > 0 else v + eps

    params = {}
    for r in per_class:
        params[int(r[label])] = (math.log(r["_n"] / total),
                                 [(r[f"m_{c}"], variance(r[f"v_{c}"] or 0.0)) for c in cols])

    def loglik(cls: int):
        if cls not in params:
            return F.lit(float("-inf"))
        prior, feats = params[cls]
        expr = F.lit(prior)
        for c, (m, v) in zip(cols, feats):
            expr = expr - F.lit(0.5 * math.log(2 * math.pi * v)) \
                - F.pow(F.col(c).cast("double") - F.lit(m), 2) / F.lit(2 * v)
        return expr

    def score(df: DataFrame) -> DataFrame:
        if 1 not in params:
            p = F.lit(0.0)
        elif 0 not in params:
            p = F.lit(1.0)
        else:
            p = F.lit(1.0) / (F.lit(1.0) + F.exp(loglik(0) - loglik(1)))
        return df.withColumn("p_paid", p)

    return score


def fit_standardized_nb(train: DataFrame, cols: Sequence[str], label: str = "status",
                        key: str = "loan_id") -> Scorer:
    """Gaussian naive Bayes on features standardised with training mean and population std."""
    stats = prep.fit_standard(train, cols)
    inner = fit_gaussian_nb(prep.apply_standard(train, stats), cols, label)

    def score(df: DataFrame) -> DataFrame:
        scored = inner(prep.apply_standard(df, stats)).select(key, "p_paid")
        return df.join(scored, key, "left")

    return score


def fit_decision_tree(train: DataFrame, cols: Sequence[str], label: str = "status",
                      min_leaf: int = 1, min_gain: float = 0.0, max_depth: int = 30,
                      seed: int = 42) -> Scorer:
    """Gini decision tree; p_paid = share of status 1 among the training rows of the leaf."""
    data = assemble(train, cols).filter(F.col("features").isNotNull())
    tree = DecisionTreeClassifier(featuresCol="features", labelCol=label, impurity="gini",
                                  maxDepth=max_depth, maxBins=TREE_BINS,
                                  minInstancesPerNode=min_leaf, minInfoGain=min_gain, seed=seed,
                                  checkpointInterval=10)
    return _mllib_scorer(tree.fit(data), cols)


def fit_random_forest(train: DataFrame, cols: Sequence[str], label: str = "status",
                      trees: int = 500, max_depth: int = 30, seed: int = 42) -> Scorer:
    """Bootstrap forest; each split considers floor(sqrt(features)) random features."""
    return fit_forest(train, cols, label, trees, max(1, math.isqrt(len(cols))), max_depth, seed)


def fit_neural_net(train: DataFrame, cols: Sequence[str], label: str = "status",
                   key: str = "loan_id", widths: Sequence[int] = WIDTHS, epochs: int = 50,
                   batch: int = 100, validation: float = 0.25, seed: int = 7) -> tuple[Scorer, int]:
    """Two hidden layers (n and n // 2 units); n chosen by accuracy on a seeded validation part.

    Features are standardised with the training mean and population std.  All
    widths are trained together, for ``epochs`` epochs in batches of ``batch``
    rows; the kept network is the one with the best width (the smallest on ties).
    Rows to score that lack a feature get a NULL p_paid.
    """
    stats = prep.fit_standard(train, cols)
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()

    def features(df: DataFrame):
        scaled = [(F.col(c).cast("double") - F.lit(stats[c][0])) / F.lit(stats[c][1] or 1.0) for c in cols]
        return df.withColumn("_x", F.when(complete, F.array(*scaled)))

    parts = prep.holdout_split(features(train.na.drop(subset=[*cols, label])), key, seed, validation, "_part")
    fit_rows = parts.filter(F.col("_part") == "train").select(F.col(key).alias("key"), F.col("_x").alias("x"), F.col(label).alias("y"))
    networks = train_networks(fit_rows, widths, epochs, batch, seed)
    held = parts.filter(F.col("_part") == "test").select(label, network_scores(networks, "_x").alias("_p"))
    hits = held.agg(*[F.avg((threshold_label(F.col("_p")[i]) == F.col(label)).cast("double")) for i in range(len(networks))]).first()
    _, width = min((-(hit or 0.0), w) for hit, w in zip(hits, networks))
    best = {width: networks[width]}

    def score(df: DataFrame) -> DataFrame:
        return features(df).withColumn("p_paid", network_scores(best, "_x")[0]).drop("_x")

    return score, width


def _tree_from_model(model) -> dict:
    """The fitted tree as nested dicts: class counts per node, split feature and threshold."""
    def walk(node) -> dict:
        counts = [float(c) for c in node.impurityStats().stats()]
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            return {"counts": counts, "feature": int(split.featureIndex()),
                    "threshold": float(split.threshold()),
                    "left": walk(node.leftChild()), "right": walk(node.rightChild())}
        return {"counts": counts}
    return walk(model._java_obj.rootNode())


def _risk(node: dict) -> float:
    return sum(node["counts"]) - max(node["counts"])


def _leaves(node: dict) -> list[dict]:
    return [node] if "feature" not in node else _leaves(node["left"]) + _leaves(node["right"])


def _collapse_small(node: dict, min_split: int) -> dict:
    if "feature" not in node:
        return node
    if sum(node["counts"]) < min_split:
        return {"counts": node["counts"]}
    return {**node, "left": _collapse_small(node["left"], min_split),
            "right": _collapse_small(node["right"], min_split)}


def prune_tree(root: dict, min_split: int = 20, cp: float = 0.01) -> dict:
    """Cost-complexity pruning of a classification tree.

    Nodes with fewer than ``min_split`` training rows are made leaves; then the
    weakest link (smallest drop in misclassified rows per extra leaf) is
    collapsed while that drop, relative to the root's misclassified rows, is
    below ``cp``.
    """
    tree = _collapse_small(root, min_split)
    root_risk = _risk(tree)
    if root_risk == 0:
        return {"counts": tree["counts"]}
    while True:
        weakest = None

        def visit(node: dict, path: tuple) -> None:
            nonlocal weakest
            if "feature" not in node:
                return
            leaves = _leaves(node)
            gain = (_risk(node) - sum(_risk(leaf) for leaf in leaves)) / (len(leaves) - 1)
            if weakest is None or gain < weakest[0]:
                weakest = (gain, path)
            visit(node["left"], path + ("left",))
            visit(node["right"], path + ("right",))

        visit(tree, ())
        if weakest is None or weakest[0] / root_risk >= cp:
            return tree
        if not weakest[1]:
            return {"counts": tree["counts"]}
        parent = tree
        for step in weakest[1][:-1]:
            parent = parent[step]
        parent[weakest[1][-1]] = {"counts": parent[weakest[1][-1]]["counts"]}


def tree_expression(node: dict, cols: Sequence[str], positive: int = 1):
    """Share of class ``positive`` in the row's leaf, as nested built-in CASE WHEN expressions."""
    if "feature" not in node:
        total = sum(node["counts"])
        share = node["counts"][positive] / total if total and len(node["counts"]) > positive else 0.0
        return F.lit(float(share))
    x = F.col(cols[node["feature"]]).cast("double")
    return F.when(x <= F.lit(node["threshold"]), tree_expression(node["left"], cols, positive)) \
        .otherwise(tree_expression(node["right"], cols, positive))


def fit_pruned_decision_tree(train: DataFrame, cols: Sequence[str], label: str = "status",
                             min_leaf: int = 7, min_split: int = 20, cp: float = 0.01,
                             max_depth: int = 30, seed: int = 42) -> Scorer:
    """Gini tree with leaves of at least ``min_leaf`` rows, pruned (``prune_tree``) and scored JVM-side.

    p_paid = share of status 1 among the training rows of the row's leaf.
    """
    data = assemble(train, cols).filter(F.col("features").isNotNull())
    tree = DecisionTreeClassifier(featuresCol="features", labelCol=label, impurity="gini",
                                  maxDepth=max_depth, maxBins=TREE_BINS,
                                  minInstancesPerNode=min_leaf, minInfoGain=0.0, seed=seed)
    pruned = prune_tree(_tree_from_model(tree.fit(data)), min_split, cp)
    expr = tree_expression(pruned, list(cols))
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()

    def score(df: DataFrame) -> DataFrame:
        return df.withColumn("p_paid", F.when(complete, expr))

    return score
