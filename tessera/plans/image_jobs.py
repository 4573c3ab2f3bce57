"""Digit-image jobs over the ``digit_train`` and ``digit_test`` tables of a data folder.

The classifier trained on all valid training images is saved with its loss history under
the checkpoint folder; scoring jobs load it from there.
"""

from __future__ import annotations

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import Checked, images
from tessera.sources.tables import read_table
from tessera.workspace import latest_models, materialize, run_path, save_models, stable_path


def checked_images(spark: SparkSession, data_dir: str) -> Checked:
    return images.validate_images(read_table(spark, data_dir, "digit_train"),
                                  read_table(spark, data_dir, "digit_test"))


def valid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return checked_images(spark, data_dir).valid


def training_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_images(spark, data_dir).where("labeled")


def read_digit_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images of both tables, written as a table beside the quarantined ones."""
    checked = checked_images(spark, data_dir)
    out = run_path(spark, "tables", "images")
    checked.rejects.write.parquet(f"{out}/rejects")
    return materialize(checked.valid, f"{out}/valid")


def image_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest tenth of the valid training image ids as ``validation``, the rest ``train``."""
    return images.validation_split(training_images(spark, data_dir))


def reshape_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid image as a 28 x 28 row-major grid."""
    return images.reshape_images(valid_images(spark, data_dir))


def image_classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the 'train' split, save the model, report accuracy on the 'validation' split."""
    train_images = training_images(spark, data_dir)
    split = images.validation_split(train_images)
    rows = train_images.join(split, "image_id")
    out = run_path(spark, "models", "digits_holdout")
    fit_rows = materialize(rows, f"{out}/rows")
    model = images.train_classifier(fit_rows.where(F.col("split") == "train"))
    model.write().save(f"{out}/model")
    held_out = fit_rows.where(F.col("split") == "validation")
    predicted = images.classify(model, held_out).join(held_out.select("image_id", "label"),
                                                      "image_id")
    sizes = fit_rows.groupBy().agg(
        F.sum((F.col("split") == "train").cast("long")).alias("n_train"),
        F.sum((F.col("split") == "validation").cast("long")).alias("n_validation")).first()
    quality = predicted.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))
                            .alias("accuracy"))
    return quality.select(F.lit(sizes["n_train"]).cast("long").alias("n_train"),
                          F.lit(sizes["n_validation"]).cast("long").alias("n_validation"),
                          F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"))


def _saved_classifiers(spark: SparkSession, data_dir: str) -> str:
    return stable_path(spark, "models", "digits", data_dir, images.HIDDEN, images.MLP_MAX_ITER,
                       images.MLP_SEED)


def train_image_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss after each training pass of the classifier fitted to all valid training images."""
    model = images.train_classifier(training_images(spark, data_dir))
    save_models(spark, _saved_classifiers(spark, data_dir), model=model)
    summary = model.summary() if callable(model.summary) else model.summary
    return spark.createDataFrame(  # one value per iteration
        [(i + 1, float(v)) for i, v in enumerate(summary.objectiveHistory)],
        "iteration INT, loss DOUBLE")


def classify_test_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every valid test image with the saved classifier and write a predictions CSV."""
    base = _saved_classifiers(spark, data_dir)
    if latest_models(spark, base) is None:
        train_image_classifier(spark, data_dir)
    model = MultilayerPerceptronClassificationModel.load(f"{latest_models(spark, base)}/model")
    unlabelled = valid_images(spark, data_dir).where(~F.col("labeled"))
    out = run_path(spark, "reports", "digit_predictions")
    saved = materialize(images.classify(model, unlabelled), f"{out}/table")
    saved.write.option("header", True).csv(f"{out}/predictions_csv")
    return saved


def evaluate_supplied_network(spark: SparkSession, data_dir: str, weights: DataFrame) -> DataFrame:
    """Images per digit, and how many of them a network recognises whose weights are given as a table."""
    labelled = training_images(spark, data_dir).where(F.col("label").between(0, images.N_CLASSES - 1))
    return images.hits_per_label(labelled, images.network_weights(weights))
