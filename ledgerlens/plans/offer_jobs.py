"""Offer and scoring jobs: score unlabelled loans, pseudo-label offers, compare feature sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.offers import threshold_label
from ledgerlens.operators import features, ledger, metrics, models, neighbours, segments
from ledgerlens.operators.features import MODEL_FEATURES
from ledgerlens.plans.io import write_parquet
from ledgerlens.plans.ledger_jobs import loan_feature_rows, offer_candidate_rows
from ledgerlens.plans.model_jobs import fit_pruned_tree, materialize, split_model_table
from ledgerlens.session import run_dir
from ledgerlens.sources.delimited import export_file
from ledgerlens.sources.tables import BankTables

FEATURES = list(MODEL_FEATURES)
UNION_COLUMNS = ["is_pseudo", "loan_id", *FEATURES[:4], "amount_loan", "duration", "disp", "status"]


def _union_rows(table: DataFrame, is_pseudo: bool) -> DataFrame:
    return table.select(
        F.lit(is_pseudo).alias("is_pseudo"), F.col("loan_id").cast("long"),
        *[F.col(c).cast("double") for c in FEATURES[:3]], F.col("date_diff").cast("int"),
        F.col("amount_loan").cast("double"), F.col("duration").cast("int"),
        F.col("disp").cast("int"), F.col("status").cast("int"))


def self_train(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, pseudo-label the offer candidates, write the union and refit once on it.

    Rows are keyed by ``(is_pseudo, loan_id)``: an offer's ``loan_id`` is its
    account id and may equal a real loan id.  ``p_paid`` comes from the
    refitted model; a row with a missing feature gets none.
    """
    table = materialize(_model_table(spark, folder))
    train = table.na.drop(subset=FEATURES)
    first, _, _ = models.fit_logistic_tuned(train, FEATURES)
    candidates = materialize(offer_candidate_rows(spark, folder))
    labelled = first(candidates).withColumn("status", threshold_label("p_paid")).drop("p_paid")
    union = _union_rows(table, False).unionByName(_union_rows(labelled, True))
    union = write_parquet(union.withColumn("_row", F.concat_ws(":", "is_pseudo", "loan_id")),
                          f"{run_dir(spark, 'self_train')}/union")
    second, _, _ = models.fit_logistic_tuned(union.na.drop(subset=FEATURES), FEATURES, key="_row")
    return second(union).select(*UNION_COLUMNS, F.col("p_paid").cast("double"))


def _model_table(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerlens.plans.ledger_jobs import model_table
    return model_table(spark, folder)


def score_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of default of every unlabelled loan, from a model trained without ``disp``.

    Writes ``Id, Predicted`` as one CSV file and returns it.
    """
    cols = [c for c in FEATURES if c != "disp"]
    train = materialize(_model_table(spark, folder).na.drop(subset=cols))
    score, _, _ = models.fit_logistic_tuned(train, cols)
    t = BankTables(spark, folder)
    rows = features.scoring_table(ledger.postings(t.trans, ledger.FEATURE_INPUT), ledger.distinct_loans(t.loan))
    out = score(rows).select(F.col("loan_id").alias("Id"),
                             (1 - F.col("p_paid")).cast("double").alias("Predicted"))
    return export_file(out, run_dir(spark, "score_applications"))


# Features of the two-model scoring job.
TWO_MODEL_FEATURES = ["amount_std", "amount_mean", "num_transactions", "total_withdrawn",
                      "balance_std", "balance_mean", "amount_loan", "duration"]


def score_two_models(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic and Gaussian naive Bayes on eight loan features; P(default) of each unlabelled loan."""
    rows = materialize(loan_feature_rows(spark, folder))
    train = rows.filter(F.col("status").isNotNull()).na.drop(subset=TWO_MODEL_FEATURES) \
        .withColumn("status", features.binary_status())
    scoring = rows.filter(F.col("status").isNull())
    fitted = {
        "logistic": models.fit_standardized_logistic(train, TWO_MODEL_FEATURES),
        "naive_bayes": models.fit_standardized_nb(train, TWO_MODEL_FEATURES),
    }
    base = run_dir(spark, "score_two_models")
    outs = []
    for name, score in fitted.items():
        result = score(scoring).select(F.col("loan_id").alias("Id"),
                                       (1 - F.col("p_paid")).cast("double").alias("Predicted"))
        outs.append(export_file(result, f"{base}/{name}").select(F.lit(name).alias("model"), "Id", "Predicted"))
    return outs[0].unionByName(outs[1])


def score_terms(spark: SparkSession, folder: str, terms: DataFrame) -> DataFrame:
    """Score supplied terms ``(account_id, amount_loan, duration)`` on each account's history.

    The model is the main repayment model fitted on the model table; each
    account's features come from its whole ledger.
    """
    t = BankTables(spark, folder)
    train = materialize(_model_table(spark, folder).na.drop(subset=FEATURES))
    score, _, _ = models.fit_logistic_tuned(train, FEATURES)
    history = features.with_disponent_flag(
        features.account_features(ledger.postings(t.trans, ledger.FEATURE_INPUT)), t.disp)
    rows = history.join(terms, "account_id").withColumn("loan_id", F.col("account_id"))
    scored = score(rows)
    return scored.select("account_id", "amount_loan", "duration",
                         F.col("p_paid").cast("double"), threshold_label("p_paid").alias("predicted"))


COMPARE_MODELS = ("naive_bayes", "decision_tree", "knn", "logistic")


def compare_feature_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, error and AUC of four classifiers on features, components and both (one split)."""
    train, test = split_model_table(spark, folder)
    to_components, pcs = segments.components_for(train, FEATURES, 0.8)
    train, test = materialize(to_components(train)), materialize(to_components(test))
    sets = {"features": FEATURES, "components": pcs, "both": FEATURES + pcs}
    results = []
    for set_name, cols in sets.items():
        for model in COMPARE_MODELS:
            if model == "naive_bayes":
                scored = models.fit_gaussian_nb(train, cols, sample_variance=True)(test)
            elif model == "decision_tree":
                scored = fit_pruned_tree(train, cols)(test)
            elif model == "knn":
                scored = neighbours.knn_scores(test, train, cols, 5)
            else:
                scored = models.fit_logistic_tuned(train, cols)[0](test)
            pred = models.predict(scored).withColumnRenamed("status", "actual")
            acc = metrics.accuracy(pred, "actual", "predicted").first()["accuracy"]
            auc = metrics.roc_auc(pred, "actual", "p_paid").first()["auc"]
            results.append((model, set_name, acc, None if acc is None else 1 - acc, auc))
    return spark.createDataFrame(results, "model string, feature_set string, accuracy double, "
                                          "error double, auc double")

