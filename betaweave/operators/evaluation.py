"""Evaluation of scored samples, one model per group.

A scores table has columns (model, sample_title, label, probability, prediction); any number of
models and folds are evaluated in one job. Curves and areas are exact: rows are first collapsed
to one row per (model, distinct score) with the count of each label, and the running counts
along the scores are taken in ranges, so one model's scores are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betaweave.functions.labels import class_name
from betaweave.operators.running import running_totals
from betaweave.session import stable


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """tn, fp, fn, tp per model (rows are the actual class, columns the predicted class)."""
    lab, pred = F.col("label"), F.col("prediction")
    return scores.groupBy("model").agg(
        F.count_if((lab == 0) & (pred == 0)).cast("bigint").alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).cast("bigint").alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).cast("bigint").alias("fn"),
        F.count_if((lab == 1) & (pred == 1)).cast("bigint").alias("tp"),
    )


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """Accuracy, balanced accuracy, specificity and class-1 precision, recall and F1; 0 on a zero denominator."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    specificity = _ratio(tn, tn + fp)
    return confusion.select(
        "model",
        _ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        ((recall + specificity) / 2).alias("balanced_accuracy"),
        specificity.alias("specificity"),
        precision.alias("precision"),
        recall.alias("recall"),
        _ratio(2 * precision * recall, precision + recall).alias("f1"),
    )


def score_counts(scores: DataFrame) -> DataFrame:
    """One row per model and distinct probability: how many rows of each label have it (``pos``, ``neg``),
    and how many have it or a higher one (``tp``, ``fp``); ``step`` numbers the scores of a model from the highest."""
    per_score = scores.groupBy("model", "probability").agg(
        F.count_if(F.col("label") == 1).cast("bigint").alias("pos"),
        F.count_if(F.col("label") == 0).cast("bigint").alias("neg"))
    return running_totals(per_score, "model", [F.desc("probability")], {"tp": F.col("pos"), "fp": F.col("neg"), "step": F.lit(1)})


def roc_auc(scores: DataFrame) -> DataFrame:
    """Exact area under the ROC curve; a tie between a positive and a negative counts one half."""
    pairs = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") * 0.5))
    return score_counts(scores).groupBy("model").agg(
        F.try_divide(pairs, F.max("tp").cast("double") * F.max("fp")).alias("auc"))


def average_precision(scores: DataFrame) -> DataFrame:
    """Step sum of precision over recall increments, thresholds from high to low."""
    gained = F.sum(F.col("pos") * F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")))
    return score_counts(scores).groupBy("model").agg(F.try_divide(gained, F.max("tp").cast("double")).alias("ap"))


def _class_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("model").agg(F.max("tp").alias("n_pos"), F.max("fp").alias("n_neg"))


def roc_curve(scores: DataFrame, drop_intermediate: bool = True) -> DataFrame:
    """ROC points per model at each distinct score, collinear interior points dropped, (0, 0) first."""
    counts = stable(score_counts(scores))
    if drop_intermediate:
        # A point lies on a line with its neighbours if the next score adds the same counts.
        following = counts.select("model", (F.col("step") - 1).alias("step"), F.col("pos").alias("next_pos"), F.col("neg").alias("next_neg"))
        counts = counts.join(following, ["model", "step"], "left").filter(
            (F.col("step") == 1) | F.col("next_pos").isNull() | (F.col("next_pos") != F.col("pos")) | (F.col("next_neg") != F.col("neg")))
    points = counts.select("model", F.col("probability").alias("threshold"), "tp", "fp")
    origin = points.select("model").distinct().select("model", F.lit(None).cast("double").alias("threshold"),
                                                      F.lit(0).cast("bigint").alias("tp"), F.lit(0).cast("bigint").alias("fp"))
    points = running_totals(points.unionByName(origin), "model", [F.desc_nulls_first("threshold")], {"point_no": F.lit(1)})
    return points.join(_class_totals(points), "model").select(
        "model", (F.col("point_no") - 1).cast("int").alias("point_no"), "threshold",
        F.try_divide(F.col("fp").cast("double"), F.col("n_neg")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("n_pos")).alias("tpr"))


def pr_curve(scores: DataFrame) -> DataFrame:
    """Precision and recall per model at each distinct score, plus the start point (recall 0, precision 1)."""
    counts = stable(score_counts(scores))
    counts = counts.join(_class_totals(counts), "model")
    points = counts.select("model", F.col("probability").alias("threshold"),
                           (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                           F.try_divide(F.col("tp").cast("double"), F.col("n_pos")).alias("recall"))
    start = (scores.select("model").distinct()
             .select("model", F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
                     F.lit(0.0).alias("recall")))
    return points.unionByName(start)


def prediction_report(scores: DataFrame) -> DataFrame:
    """Class names, a match flag and the confidence of the predicted class per model and sample."""
    p = F.col("probability")
    return scores.select(
        "model", "sample_title",
        class_name(F.col("label")).alias("actual"),
        class_name(F.col("prediction")).alias("predicted"),
        (F.col("label") == F.col("prediction")).alias("correct"),
        F.when(F.col("prediction") == 1, p).otherwise(1 - p).alias("confidence"),
    )


def soft_vote(scores: DataFrame) -> DataFrame:
    """Mean probability over the models scoring each sample; class 1 when strictly above 0.5."""
    return (scores.groupBy("sample_title")
            .agg(F.first("label").alias("label"), F.count(F.lit(1)).cast("bigint").alias("n_models"),
                 F.avg("probability").alias("probability"))
            .select("sample_title", "label", "n_models", "probability",
                    (F.col("probability") > 0.5).cast("int").alias("prediction")))
