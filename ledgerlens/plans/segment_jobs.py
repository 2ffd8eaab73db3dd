"""Segmentation jobs: principal components, k-means, Ward and silhouettes of the loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import segments
from ledgerlens.operators.features import MODEL_FEATURES
from ledgerlens.plans.model_jobs import complete_model_table, materialize

FEATURES = list(MODEL_FEATURES)
# Features of the variance table: the loan term is left out.
VARIANCE_FEATURES = [c for c in FEATURES if c != "duration"]
PC = ["pc1", "pc2"]


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    rows = complete_model_table(spark, folder)
    return materialize(segments.pca_scores(rows, FEATURES).join(
        rows.select("loan_id", "duration", "status"), "loan_id"))


def pca_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each loan's first two principal components of the standardised features."""
    return segments.pca_scores(complete_model_table(spark, folder), FEATURES)


def pca_by_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Variance explained per component and the fewest components reaching 80%."""
    rows = complete_model_table(spark, folder).na.drop(subset=VARIANCE_FEATURES)
    return segments.pca_by_variance(rows, VARIANCE_FEATURES, 0.8)


def kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Four k-means clusters on two components, best of 25 starts."""
    return segments.kmeans_clusters(_scores(spark, folder), PC, 4, 25)


def elbow_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Best within-cluster sum of squares for k = 1..10 (10 starts each) and its change."""
    return segments.elbow_curve(_scores(spark, folder), PC, range(1, 11), 10)


def ward_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Four Ward clusters on two components."""
    return segments.ward_clusters(_scores(spark, folder), PC, 4)


def silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Exact silhouette per loan-term group in the plane of the first two components."""
    per = segments.silhouette(_scores(spark, folder), PC, "duration")
    return per.groupBy(F.col("duration").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("loans"), F.avg("s").alias("silhouette"))


def silhouette_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Overall silhouette of the loan-term groups estimated from a bounded sample."""
    return segments.silhouette_sampled(_scores(spark, folder), PC, "duration")


def segment_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Ward and k-means (4 clusters) on two components and on features plus components.

    Writes the per-loan labels of each pairing and returns one silhouette per pairing.
    """
    from ledgerlens.plans.io import write_parquet
    from ledgerlens.session import run_dir
    rows = complete_model_table(spark, folder)
    z, _ = segments.standardize_sample(rows, FEATURES)
    _, vectors = segments.correlation_eigen(z, FEATURES)
    points = materialize(segments.project(z, FEATURES, vectors, 2).select("loan_id", *FEATURES, *PC))
    inputs = {"components": PC, "features_components": [*FEATURES, *PC]}
    base = run_dir(spark, "segment_accounts")
    results = []
    for input_set, cols in inputs.items():
        labelled = {
            "ward": segments.ward_clusters(points, cols, 4),
            "kmeans": segments.kmeans_clusters(points, cols, 4, 25).drop("wcss"),
        }
        with_labels = points
        for method, labels in labelled.items():
            labels = write_parquet(labels, f"{base}/labels/{method}_{input_set}")
            with_labels = with_labels.join(labels.withColumnRenamed("cluster", method), "loan_id")
        for method, per in zip(labelled, segments.silhouettes(with_labels, cols, list(labelled))):
            results.append(per.agg(
                F.lit(method).alias("method"), F.lit(input_set).alias("input_set"),
                F.count_distinct(F.col(method)).cast("int").alias("clusters"),
                F.avg("s").alias("silhouette")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
