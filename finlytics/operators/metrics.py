"""Classification metrics: exact ROC AUC, confusion counts and class-weighted metrics."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_auc(scored: DataFrame, score: str, label: str, positive: float = 1.0) -> float | None:
    """Exact area under the ROC curve; ties between classes count one half.

    Uses MLlib's evaluator with ``numBins=0``: scores are grouped and sorted with a distributed
    sort, and the curve has one point per distinct score. None when a class is absent.
    """
    data = scored.select(F.col(score).cast("double").alias("_score"),
                         (F.col(label) == F.lit(positive)).cast("double").alias("_label")
                         ).filter(F.col("_score").isNotNull() & F.col("_label").isNotNull())
    counts = data.agg(F.sum("_label").alias("pos"), F.count(F.lit(1)).alias("n")).first()
    if not counts["n"] or counts["pos"] in (None, 0) or counts["pos"] == counts["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="_score", labelCol="_label",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(data))


def exact_auc_frame(scored: DataFrame, score: str, label: str) -> DataFrame:
    """``exact_auc`` as a one-row DataFrame with column ``auc``."""
    value = exact_auc(scored, score, label)
    return scored.sparkSession.createDataFrame([(value,)], "auc double")


def confusion_counts(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Long-form confusion matrix: one row per (label, prediction) cell that occurs."""
    return (scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(label, prediction))


def binary_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Accuracy, class-weighted precision and recall, and those of class 1, in one aggregate.

    A class never predicted has precision 0. Weights are the classes' true counts.
    """
    y, p = F.col(label), F.col(prediction)
    c = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"),
        F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"),
        F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"),
    )

    def div(a, b):
        return F.try_divide(a.cast("double"), b.cast("double"))

    tp, fp, tn, fn, n = (F.col(x) for x in ("tp", "fp", "tn", "fn", "n"))
    prec1, prec0 = F.coalesce(div(tp, tp + fp), F.lit(0.0)), F.coalesce(div(tn, tn + fn), F.lit(0.0))
    rec1, rec0 = div(tp, tp + fn), div(tn, tn + fp)
    pos, neg = tp + fn, tn + fp
    return c.select(
        div(tp + tn, n).alias("accuracy"),
        div(pos * prec1 + neg * prec0, n).alias("weighted_precision"),
        div(pos * F.coalesce(rec1, F.lit(0.0)) + neg * F.coalesce(rec0, F.lit(0.0)), n)
        .alias("weighted_recall"),
        prec1.alias("precision_default"),
        rec1.alias("recall_default"),
    )
