"""Model jobs: split the model table, fit a repayment model, score the test loans, report.

The model table is checkpointed once per job: the fits read it many times,
and the checkpoint also cuts the ledger lineage, so a lost executor costs a
re-read of a small table rather than a new pass over the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.offers import threshold_label
from ledgerlens.operators import metrics, models, neighbours, prep
from ledgerlens.operators.features import MODEL_FEATURES
from ledgerlens.operators.full_tree import fit_full_tree
from ledgerlens.plans.io import write_parquet
from ledgerlens.plans.ledger_jobs import model_table
from ledgerlens.plans.sql_fragments import MODEL_TABLE
from ledgerlens.session import checkpoint_dir, run_dir

FEATURES = list(MODEL_FEATURES)
SPLIT_SEED = 42
# Values of k tried by the k-nearest-neighbour sweep.
SWEEP_KS = tuple(range(2, 198, 5))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the written copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def complete_model_table(spark: SparkSession, folder: str) -> DataFrame:
    """Model-table rows with every feature present, checkpointed."""
    return materialize(model_table(spark, folder).na.drop(subset=FEATURES))


def split_model_table(spark: SparkSession, folder: str, seed: int = SPLIT_SEED):
    """``(train, test)`` of the complete model table by the seeded hash split."""
    rows = prep.holdout_split(complete_model_table(spark, folder), "loan_id", seed)
    return rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")


def evaluation_report(predictions: DataFrame, label: str = "status") -> dict[str, DataFrame]:
    """Accuracy, confusion matrix, per-class report, ROC curve and AUC of test predictions."""
    p = predictions.withColumnRenamed(label, "actual")
    return {
        "accuracy": metrics.accuracy(p, "actual", "predicted"),
        "confusion_matrix": metrics.confusion_matrix(p, "actual", "predicted"),
        "class_report": metrics.class_report(p, "actual", "predicted"),
        "roc_curve": metrics.roc_curve(p, "actual", "p_paid"),
        "roc_auc": metrics.roc_auc(p, "actual", "p_paid", "loan_id"),
    }


def _finish(spark: SparkSession, job: str, predictions: DataFrame,
            reports: tuple[str, ...]) -> DataFrame:
    """Write the test predictions and the requested reports; return the predictions."""
    base = run_dir(spark, job)
    written = write_parquet(predictions, f"{base}/predictions")
    report = evaluation_report(written)
    for name in reports:
        report[name].repartition(1).write.mode("overwrite").parquet(f"{base}/report/{name}")
    return written





def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """'train' / 'test' side of every model-table loan (seed 42)."""
    return prep.holdout_split(model_table(spark, folder), "loan_id", SPLIT_SEED).select(
        "loan_id", "split")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five folds per repayment status, sizes within one of each other."""
    return prep.stratified_folds(model_table(spark, folder), "status", "loan_id", 0, 5).select(
        "loan_id", "status", "fold")


def undersample(spark: SparkSession, folder: str) -> DataFrame:
    """All unpaid loans plus as many seeded repaid ones."""
    return prep.undersample(model_table(spark, folder), "status", "loan_id", 0).select(
        "loan_id", "status")


BALANCED_WEIGHTS_SQL = f"""WITH {MODEL_TABLE}
SELECT loan_id, status, count(*) OVER () / (2.0 * count(*) OVER (PARTITION BY status)) AS weight
FROM model_table"""


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weight n / (2 n_c) per loan."""
    return prep.balanced_weights(model_table(spark, folder), "status").select(
        "loan_id", "status", "weight")


def logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline logistic regression (standardised, C = 1) on the test loans."""
    train, test = split_model_table(spark, folder)
    score = models.fit_standardized_logistic(train, FEATURES)
    return _finish(spark, "logistic", models.predict(score(test)),
                   ("accuracy", "confusion_matrix", "class_report"))


def logistic_tuned(spark: SparkSession, folder: str) -> DataFrame:
    """The main repayment model on the test loans, with the chosen C."""
    train, test = split_model_table(spark, folder)
    score, c, _ = models.fit_logistic_tuned(train, FEATURES)
    rows = models.predict(score(test)).withColumn("c", F.lit(float(c)))
    return _finish(spark, "logistic_tuned", rows, ("confusion_matrix", "roc_curve", "roc_auc"))


def gaussian_nb(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian naive Bayes on standardised features, on the test loans."""
    train, test = split_model_table(spark, folder)
    score = models.fit_standardized_nb(train, FEATURES)
    return _finish(spark, "gaussian_nb", models.predict(score(test)),
                   ("accuracy", "confusion_matrix", "class_report"))


def gaussian_nb_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian naive Bayes on unscaled features with sample variances."""
    train, test = split_model_table(spark, folder)
    score = models.fit_gaussian_nb(train, FEATURES, sample_variance=True)
    return _finish(spark, "gaussian_nb_raw", models.predict(score(test)), ("accuracy", "roc_auc"))


def knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest training loans (unscaled) vote for each test loan."""
    train, test = split_model_table(spark, folder)
    scored = neighbours.knn_scores(test, train, FEATURES, 5)
    return _finish(spark, "knn_classify", models.predict(scored), ("accuracy", "roc_auc"))


def knn_sweep(spark: SparkSession, folder: str, ks=SWEEP_KS, validation_seed: int = 5) -> DataFrame:
    """Validation accuracy per k; the best k is refitted on all of train and reported on test."""
    train, test = split_model_table(spark, folder)
    parts = prep.holdout_split(train.drop("split"), "loan_id", validation_seed, 0.2, "_part")
    fit_rows, held = parts.filter(F.col("_part") == "train"), parts.filter(F.col("_part") == "test")
    bounds = prep.fit_minmax(fit_rows, FEATURES)
    nn = neighbours.nearest_neighbours(prep.apply_minmax(held, bounds),
                                       prep.apply_minmax(fit_rows, bounds), FEATURES, max(ks))
    voted = held.select("loan_id", "status").join(nn, "loan_id")
    per_k = voted.select("status", F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), threshold_label(
            neighbours.vote_share("labels", k)).alias("pred")) for k in ks])).alias("_v")) \
        .select("status", "_v.k", "_v.pred")
    table = per_k.groupBy("k").agg(F.avg((F.col("pred") == F.col("status")).cast("double"))
                                   .alias("accuracy"))
    rows = {r["k"]: r["accuracy"] for r in table.collect()}
    best_acc = max(rows.values())
    best_k = min(k for k, a in rows.items() if a == best_acc)
    sweep = spark.createDataFrame([(int(k), float(rows[k]), k == best_k) for k in ks],
                                  "k int, accuracy double, best boolean")
    final_bounds = prep.fit_minmax(train, FEATURES)
    scored = neighbours.knn_scores(prep.apply_minmax(test, final_bounds),
                                   prep.apply_minmax(train, final_bounds), FEATURES, best_k)
    _finish(spark, "knn_sweep", models.predict(scored), ("accuracy", "confusion_matrix", "roc_auc"))
    return sweep


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Gini tree with pure leaves, at most 30 splits deep, on the test loans."""
    train, test = split_model_table(spark, folder)
    score = fit_full_tree(train, FEATURES)
    return _finish(spark, "decision_tree", models.predict(score(test)),
                   ("accuracy", "class_report", "roc_auc"))


# Pruning settings: at least 7 rows per leaf, 20 rows to split, complexity 0.01.
PRUNED_MIN_LEAF = 7
PRUNED_MIN_SPLIT = 20
PRUNED_COMPLEXITY = 0.01


def fit_pruned_tree(train: DataFrame, cols=FEATURES):
    return models.fit_pruned_decision_tree(train, cols, min_leaf=PRUNED_MIN_LEAF,
                                           min_split=PRUNED_MIN_SPLIT, cp=PRUNED_COMPLEXITY)


def decision_tree_pruned(spark: SparkSession, folder: str) -> DataFrame:
    """Pruned tree fitted on train and evaluated on the test loans."""
    train, test = split_model_table(spark, folder)
    score = fit_pruned_tree(train)
    return _finish(spark, "decision_tree_pruned", models.predict(score(test)),
                   ("accuracy", "roc_auc"))


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """500-tree forest on the test loans."""
    train, test = split_model_table(spark, folder)
    score = models.fit_random_forest(train, FEATURES)
    return _finish(spark, "random_forest", models.predict(score(test)),
                   ("accuracy", "class_report", "roc_auc"))


def neural_net(spark: SparkSession, folder: str) -> DataFrame:
    """Two-hidden-layer network with its width chosen on validation rows."""
    train, test = split_model_table(spark, folder)
    score, width = models.fit_neural_net(train, FEATURES)
    rows = models.predict(score(test)).withColumn("width", F.lit(int(width)))
    return _finish(spark, "neural_net", rows, ("accuracy", "class_report", "roc_auc"))
