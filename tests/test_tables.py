"""Cleaners, reviews, splits and metrics on small hand-made rows and on the sf0.01 tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import cleaning, metrics, splits


def test_reviews_quarantine_bad_stars(spark):
    # Made-up review rows with unparsable, padded and out-of-range stars.
    rows = [("r1", "u", "b1", "5"), ("r2", "u", "b1", " 4.0 "), ("r3", "u", "b1", "many"),
            ("r4", "u", "b1", "4,5"), ("r5", "u", "b1", None), ("r6", "u", "b1", ""),
            ("r7", "u", "b1", "6.0"), ("r8", "u", "b1", "-1.0"), ("r9", "u", "b1", "NaN")]
    checked = cleaning.clean_reviews(spark.createDataFrame(
        rows, "review_id STRING, user_id STRING, business_id STRING, stars STRING"))
    assert {r.review_id: r.stars for r in checked.valid.collect()} == {
        "r1": 5.0, "r2": 4.0, "r7": 6.0, "r8": -1.0}
    assert sorted(r.review_id for r in checked.rejects.collect()) == ["r3", "r4", "r5", "r6", "r9"]


def test_metrics_small_cases(spark):
    preds = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0)],
                                  "label DOUBLE, prediction DOUBLE")
    row = metrics.f1_and_accuracy(preds).first()
    assert row.n == 4 and math.isclose(row.accuracy, 0.75)
    assert math.isclose(row.f1, 0.766667, abs_tol=1e-6)
    ratings = spark.createDataFrame([(4.0, 3.0), (2.0, 4.0)], "rating DOUBLE, prediction DOUBLE")
    assert math.isclose(metrics.mean_squared_error(ratings).first().mse, 2.5)


def test_weighted_f1_matches_mllib(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    preds = spark.range(500).select(
        (F.col("id") % 5).cast("double").alias("label"),
        (F.col("id") * 7 % 3).cast("double").alias("prediction"))
    mine = metrics.f1_and_accuracy(preds).first()
    evaluator = MulticlassClassificationEvaluator()
    assert math.isclose(mine.f1, evaluator.evaluate(preds), abs_tol=1e-9)
    assert math.isclose(mine.accuracy, evaluator.setMetricName("accuracy").evaluate(preds),
                        abs_tol=1e-9)


@pytest.mark.parametrize("n_parts", [1, 7])
def test_seeded_split_ignores_partitioning(spark, n_parts):
    df = spark.range(20000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"))
    base = {r.k: r.split for r in splits.seeded_split(df, [0.6, 0.4], ["train", "test"], 12345)
            .collect()}
    again = {r.k: r.split for r in splits.seeded_split(df.repartition(n_parts).orderBy(F.rand(3)),
                                                       [0.6, 0.4], ["train", "test"], 12345)
             .collect()}
    assert base == again
    share = sum(v == "train" for v in base.values()) / len(base)
    assert abs(share - 0.6) <= 3 * math.sqrt(0.24 / len(base))
    other = {r.k: r.split for r in splits.seeded_split(df, [0.6, 0.4], ["train", "test"], 1)
             .collect()}
    assert other != base


def test_head_split_takes_lowest_ids(spark):
    df = spark.range(1, 26).withColumnRenamed("id", "image_id").repartition(4)
    got = {r.image_id: r.split for r in
           splits.head_split(df, ["image_id"], 0.1, "validation", "train").collect()}
    assert [k for k, v in sorted(got.items()) if v == "validation"] == [1, 2]
