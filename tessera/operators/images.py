"""Digit-image operators: validation, ordered validation split, reshaping, a dense neural
classifier (MLlib perceptron) and batch inference of a supplied convolutional network."""

from __future__ import annotations

import math
import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.arrays import all_in_range, argmax, reshape_grid
from tessera.operators import Checked
from tessera.operators.ordering import WIDE_ROW_PARTS, dealt
from tessera.operators.splits import head_split

# Task-side functions travel with their code, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Image geometry and grey-value range.
HEIGHT = 28
WIDTH = 28
MAX_GREY = 255.0
N_CLASSES = 10
# Dense classifier: hidden widths, iterations and seed.
HIDDEN = (120, 84)
MLP_MAX_ITER = 100
MLP_SEED = 11
# Share of the training images, lowest ids first, held out for validation.
VALIDATION_FRACTION = 0.1


def validate_images(train: DataFrame, test: DataFrame, n_pixels: int = HEIGHT * WIDTH) -> Checked:
    """Labelled and unlabelled images with exactly ``n_pixels`` grey values in [0, 255].

    ``valid``: ``image_id, labeled, label, pixels``. ``rejects``: the bad images with the
    name of their table.
    """
    labelled = train.select("image_id", F.lit(True).alias("labeled"), "label", "pixels")
    unlabelled = test.select("image_id", F.lit(False).alias("labeled"),
                             F.lit(None).cast("int").alias("label"), "pixels")
    images = labelled.unionByName(unlabelled)
    ok = F.coalesce((F.size("pixels") == n_pixels) & all_in_range(F.col("pixels"), 0.0, MAX_GREY),
                    F.lit(False))
    table = F.when(F.col("labeled"), F.lit("digit_train")).otherwise(F.lit("digit_test"))
    return Checked(images.where(ok), images.where(~ok).withColumn("table", table))


def validation_split(train: DataFrame, fraction: float = VALIDATION_FRACTION) -> DataFrame:
    """``image_id, split``: the lowest floor(n * fraction) ids are 'validation'."""
    return head_split(train.select("image_id"), ["image_id"], fraction, "validation", "train")


def reshape_images(images: DataFrame, height: int = HEIGHT, width: int = WIDTH) -> DataFrame:
    return images.select("image_id", "labeled", reshape_grid(F.col("pixels"), height, width)
                         .alias("grid"))


def image_features(images: DataFrame) -> DataFrame:
    """Add ``features``: grey values scaled to [0, 1] as a dense vector."""
    scaled = F.transform("pixels", lambda x: x.cast("double") / MAX_GREY)
    return images.withColumn("features", array_to_vector(scaled))


def perceptron(n_inputs: int = HEIGHT * WIDTH, seed: int = MLP_SEED) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(
        layers=[n_inputs, *HIDDEN, N_CLASSES], maxIter=MLP_MAX_ITER, seed=seed,
        featuresCol="features", labelCol="label_value")


def train_classifier(train: DataFrame, seed: int = MLP_SEED):
    rows = dealt(image_features(train).withColumn("label_value", F.col("label").cast("double")),
                 "image_id", most=WIDE_ROW_PARTS)
    return perceptron(seed=seed).fit(rows)


def classify(model, images: DataFrame) -> DataFrame:
    """``image_id, prediction`` (an integer class) for every image."""
    scored = model.transform(image_features(images))
    return scored.select("image_id", F.col("prediction").cast("int").alias("prediction"))


def argmax_labels(scored: DataFrame, scores: str = "scores") -> DataFrame:
    """Add ``label``: the 0-based position of the highest score, lowest position on ties."""
    return scored.withColumn("label", argmax(F.col(scores)))


# Layers of the convolutional network, as (name, shape) of its weight arrays.
CNN_SHAPES = {
    "conv1.weight": (32, 1, 5, 5), "conv1.bias": (32,),
    "conv2.weight": (32, 32, 5, 5), "conv2.bias": (32,),
    "fc1.weight": (120, 32 * 7 * 7), "fc1.bias": (120,),
    "fc2.weight": (84, 120), "fc2.bias": (84,),
    "fc3.weight": (10, 84), "fc3.bias": (10,),
}


def network_weights(table: DataFrame) -> dict[str, np.ndarray]:
    """The network's tensors from a table of ``name, shape, values`` (row-major), checked for shape.

    The architecture fixes their size, about 1 MB; larger tables are refused before they are read.
    Raises ``ValueError`` if a tensor is missing, given twice or of another shape; other rows are ignored.
    """
    own = table.where(F.col("name").isin([*CNN_SHAPES]))
    found = {r["name"]: (r["n"], list(r["shape"] or []), r["size"]) for r in own.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"), F.first("shape").alias("shape"), F.max(F.size("values")).alias("size"))
        .collect()}
    for name, shape in CNN_SHAPES.items():
        if name not in found:
            raise ValueError(f"tensor {name} is missing")
        if found[name] != (1, [*shape], math.prod(shape)):
            raise ValueError(f"tensor {name} must be given once with shape {shape}")
    weights = {r["name"]: np.array(r["values"], np.float32).reshape(r["shape"]) for r in own.collect()}
    if bad := [name for name, w in weights.items() if not np.isfinite(w).all()]:
        raise ValueError(f"tensors {bad} hold values that are not finite")
    return weights


def hits_per_label(images: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """``label, n, n_correct``: how many images of each label a network recognises."""
    truth = images.select("image_id", F.col("label").alias("truth"))
    scored = score_images_cnn(images, weights).select("image_id", "label").join(truth, "image_id")
    return scored.groupBy(F.col("truth").alias("label")).agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("truth") == F.col("label")).cast("long")).alias("n_correct"))


# Images per forward pass inside a task, which bounds the memory of the convolution windows.
CNN_BATCH = 128


def _conv_relu_pool(x, weight, bias):
    """5x5 convolution with padding 2, ReLU, then 2x2 max-pooling, on an N x C x H x W batch."""
    n, c, h, w = x.shape
    padded = np.pad(x, ((0, 0), (0, 0), (2, 2), (2, 2)))
    windows = np.lib.stride_tricks.sliding_window_view(padded, (5, 5), axis=(2, 3))
    out = np.einsum("nchwij,ocij->nohw", windows, weight, optimize=True) + bias[None, :, None, None]
    out = np.maximum(out, 0.0)
    return out.reshape(n, out.shape[1], h // 2, 2, w // 2, 2).max(axis=(3, 5))


def cnn_forward(images, weights):
    """Class scores of an N x 1 x H x W float batch."""
    x = _conv_relu_pool(images, weights["conv1.weight"], weights["conv1.bias"])
    x = _conv_relu_pool(x, weights["conv2.weight"], weights["conv2.bias"])
    x = x.reshape(len(x), -1)
    x = np.maximum(x @ weights["fc1.weight"].T + weights["fc1.bias"], 0.0)
    x = np.maximum(x @ weights["fc2.weight"].T + weights["fc2.bias"], 0.0)
    return x @ weights["fc3.weight"].T + weights["fc3.bias"]


def score_images_cnn(images: DataFrame, weights: dict, height: int = HEIGHT,
                     width: int = WIDTH) -> DataFrame:
    """``image_id, labeled, scores, label``: batch inference with supplied network weights.

    The weights (fixed by the architecture, under 1 MB) are broadcast once; each task scores
    its images in Arrow batches with one vectorised forward pass per batch.
    """
    import pandas as pd

    shared = images.sparkSession.sparkContext.broadcast(
        {k: np.asarray(v, dtype=np.float32) for k, v in weights.items()})

    def score(batches):
        w = shared.value
        for batch in batches:
            if batch.empty:
                continue
            x = np.stack(batch["pixels"].to_numpy()).astype(np.float32)
            x = x.reshape(len(x), 1, height, width)
            scores = np.concatenate([cnn_forward(x[i:i + CNN_BATCH], w)
                                     for i in range(0, len(x), CNN_BATCH)])
            yield pd.DataFrame({"image_id": batch["image_id"].to_numpy(),
                                "labeled": batch["labeled"].to_numpy(),
                                "scores": list(scores.astype(np.float32))})

    parts = int(images.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = images.select("image_id", "labeled", "pixels").repartition(parts, "image_id").mapInPandas(
        score, "image_id BIGINT, labeled BOOLEAN, scores ARRAY<FLOAT>")
    return argmax_labels(scored)
