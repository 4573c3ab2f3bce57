"""Quality metrics as distributed aggregates over a predictions table.

The confusion counts have at most (number of classes)^2 rows, so everything after the first
partial aggregate is small, whatever the size of the predictions table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(predictions: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """``label, prediction, n`` for every pair that occurs."""
    return predictions.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")) \
        .agg(F.count(F.lit(1)).alias("n"))


def scores_from_counts(counts: DataFrame) -> DataFrame:
    """``n, f1, accuracy`` from confusion counts.

    f1 is per-class F1 weighted by the true class's share; F1 of class c is
    2PR/(P+R) = 2 tp / (true c + predicted c), and 0 when tp is 0. Classes that are only
    predicted have weight 0.
    """
    hit = F.col("label").eqNullSafe(F.col("prediction"))
    per_true = counts.groupBy("label").agg(
        F.sum("n").alias("n_true"), F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("tp"))
    per_pred = counts.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("n_pred"))
    joined = per_true.join(per_pred, per_true["label"].eqNullSafe(per_pred["label"]), "left")
    f1 = F.when(F.col("tp") > 0, 2.0 * F.col("tp") / (F.col("n_true") + F.col("n_pred"))) \
        .otherwise(F.lit(0.0))
    return joined.agg(F.sum("n_true").alias("n"),
                      (F.sum(f1 * F.col("n_true")) / F.sum("n_true")).alias("f1"),
                      (F.sum("tp") / F.sum("n_true")).alias("accuracy"))


def f1_and_accuracy(predictions: DataFrame, label: str = "label",
                    prediction: str = "prediction") -> DataFrame:
    """``n, f1, accuracy`` of a predictions table."""
    return scores_from_counts(confusion_counts(predictions, label, prediction))


def weighted_f1(predictions: DataFrame, label: str = "label",
                prediction: str = "prediction") -> DataFrame:
    """``n, f1``: weighted F1 of predicted against true labels."""
    return f1_and_accuracy(predictions, label, prediction).select("n", "f1")


def accuracy(predictions: DataFrame, label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """``n, accuracy``: the share of rows whose prediction equals the label."""
    hit = F.col(label).eqNullSafe(F.col(prediction))
    return predictions.agg(F.count(F.lit(1)).alias("n"),
                           F.avg(hit.cast("double")).alias("accuracy"))


def mean_squared_error(predictions: DataFrame, label: str = "rating",
                       prediction: str = "prediction") -> DataFrame:
    """``n, mse``: mean of (label - prediction)^2."""
    return predictions.agg(F.count(F.lit(1)).alias("n"),
                           F.avg(F.pow(F.col(label) - F.col(prediction), 2)).alias("mse"))
