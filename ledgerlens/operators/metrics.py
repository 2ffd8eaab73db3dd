"""Evaluation of predictions against a 0/1 label; the positive class is 1 (repaid)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranks import global_running_sum
from ledgerlens.operators.stats import rank_auc


def accuracy(df: DataFrame, label: str = "actual", pred: str = "predicted") -> DataFrame:
    """Rows scored, correct predictions, accuracy and error rate."""
    out = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col(label) == F.col(pred)).alias("correct"))
    acc = F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double"))
    return out.select("rows", "correct", acc.alias("accuracy"), (1 - acc).alias("error"))


def confusion_matrix(df: DataFrame, label: str = "actual", pred: str = "predicted") -> DataFrame:
    """Counts ``tn, fp, fn, tp``."""
    y, p = F.col(label), F.col(pred)
    return df.agg(F.count_if((y == 0) & (p == 0)).alias("tn"),
                  F.count_if((y == 0) & (p == 1)).alias("fp"),
                  F.count_if((y == 1) & (p == 0)).alias("fn"),
                  F.count_if((y == 1) & (p == 1)).alias("tp"))


def class_report(df: DataFrame, label: str = "actual", pred: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted averages; 0/0 is 0."""
    c = confusion_matrix(df, label, pred)

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    per = c.select(F.explode(F.array(
        F.struct(F.lit("0").alias("label"), ratio(tn, tn + fn).alias("precision"),
                 ratio(tn, tn + fp).alias("recall"), (tn + fp).alias("support")),
        F.struct(F.lit("1").alias("label"), ratio(tp, tp + fp).alias("precision"),
                 ratio(tp, tp + fn).alias("recall"), (tp + fn).alias("support")),
    )).alias("_c")).select("_c.*")
    per = per.withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"),
                                     F.col("precision") + F.col("recall")))
    total = F.sum("support")
    avgs = per.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        ratio(F.sum(F.col("precision") * F.col("support")), total).alias("wp"),
        ratio(F.sum(F.col("recall") * F.col("support")), total).alias("wr"),
        ratio(F.sum(F.col("f1") * F.col("support")), total).alias("wf"),
        total.alias("n"))
    summary = avgs.select(F.explode(F.array(
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"),
                 F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("n").alias("support")),
    )).alias("_s")).select("_s.*")
    cols = ["label", "precision", "recall", "f1", "support"]
    return per.select(*cols).unionByName(summary.select(*cols))


def roc_curve(df: DataFrame, label: str = "actual", score: str = "score") -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, highest first, after a (NULL, 0, 0) row.

    Rates at threshold t count rows scoring >= t.  The running counts over the
    distinct scores are distributed (``global_running_sum``).
    """
    per_score = df.filter(F.col(score).isNotNull()).groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"),
        F.lit(1).alias("one"))
    totals = per_score.agg(F.sum("pos"), F.sum("neg")).first()
    n_pos, n_neg = (totals[0] or 0), (totals[1] or 0)
    running = global_running_sum(per_score, [F.col(score).desc()], ["pos", "neg", "one"])

    def rate(c, n):
        return F.try_divide(F.col(c).cast("double"), F.lit(float(n))) if n else F.lit(None).cast("double")

    points = running.select(
        (F.col("cum_one") + 1).cast("long").alias("seq"), F.col(score).cast("double").alias("threshold"),
        rate("cum_neg", n_neg).alias("fpr"), rate("cum_pos", n_pos).alias("tpr"))
    origin = df.sparkSession.range(1).select(
        F.lit(1).cast("long").alias("seq"), F.lit(None).cast("double").alias("threshold"),
        (F.lit(0.0) if n_neg else F.lit(None).cast("double")).alias("fpr"),
        (F.lit(0.0) if n_pos else F.lit(None).cast("double")).alias("tpr"))
    return origin.unionByName(points)


def roc_auc(df: DataFrame, label: str = "actual", score: str = "score",
            key: str = "loan_id") -> DataFrame:
    """Area under the ROC curve: P(positive outscores negative), ties counting half."""
    rows = df.filter(F.col(score).isNotNull())
    return rank_auc(rows, [], score, label, key).select(F.col("auc").cast("double"))
