"""Rating jobs: validation, reproducible split, ALS training, scoring and recommendations.

Fitted models are saved under the checkpoint folder, keyed by data folder and settings, and
reloaded by later jobs instead of being fitted again.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cleaning, history, metrics, recommend
from tessera.operators.splits import SPLIT_METHOD
from tessera.plans import inputs
from tessera.sources.tables import read_table
from tessera.workspace import materialize, run_path, save_models, stable_path


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rating rows, written as a table; incomplete rows are quarantined."""
    checked = inputs.ratings(spark, data_dir)
    out = run_path(spark, "tables", "ratings")
    checked.rejects.write.parquet(f"{out}/rejects")
    return materialize(checked.valid, f"{out}/clean")


def ratings_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings with a reproducible 60/40 ``split`` into train and test."""
    return recommend.ratings_split(inputs.ratings(spark, data_dir).valid)


def ratings_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings with what was known of their item and user before, as features free of later data."""
    return history.ratings_with_history(cleaning.timed_ratings(read_table(spark, data_dir, "ratings")).valid)


def _fitted(spark: SparkSession, name: str, data_dir: str, train: DataFrame) -> ALSModel:
    """Fit to the ratings as they are now, save the model as a new version and load it."""
    base = stable_path(spark, "models", name, data_dir, recommend.RANK, recommend.MAX_ITER,
                       recommend.REG_PARAM, recommend.ALS_SEED, recommend.SPLIT_SEED, SPLIT_METHOD)
    return ALSModel.load(f"{save_models(spark, base, als=recommend.train_als(train))}/als")


def holdout_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ALSModel]:
    """The split ratings, and the factor model trained on their 'train' part."""
    split = recommend.ratings_split(inputs.ratings(spark, data_dir).valid)
    train = split.where(F.col("split") == "train").drop("split")
    return split, _fitted(spark, "als_holdout", data_dir, train)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings with the prediction of the model trained on the train part."""
    split, model = holdout_model(spark, data_dir)
    test = split.where(F.col("split") == "test").drop("split")
    return recommend.predict_ratings(model, test)


def als_holdout_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the split and the held-out mean squared error, stored as a table."""
    split, model = holdout_model(spark, data_dir)
    test = split.where(F.col("split") == "test")
    scored = model.copy().setColdStartStrategy("nan").transform(test)
    rows = scored.unionByName(split.where(F.col("split") == "train"), allowMissingColumns=True)
    is_test = F.col("split") == "test"
    known = is_test & ~F.isnan("prediction")
    result = rows.agg(
        F.sum((~is_test).cast("long")).alias("n_train"),
        F.sum(is_test.cast("long")).alias("n_test"),
        F.sum(known.cast("long")).alias("n_scored"),
        F.sum((is_test & ~known).cast("long")).alias("n_dropped"),
        F.avg(F.when(known, F.pow(F.col("rating") - F.col("prediction"), 2))).alias("mse"))
    return materialize(result, f"{run_path(spark, 'reports', 'als_holdout_mse')}/table")


#: Ranks and regularisations that are compared.
RANKS, REGULARISATIONS = (10, 30), (0.01, 0.05, 0.1)


def tune_recommender(spark: SparkSession, data_dir: str, ranks: tuple[int, ...] = RANKS,
                     regularisations: tuple[float, ...] = REGULARISATIONS) -> DataFrame:
    """Held-out error of each rank and regularisation on one split; the best model is saved.

    The split is written once and shared by all fits. The lowest error wins, then the smaller rank,
    then the larger regularisation.
    """
    split = materialize(recommend.ratings_split(inputs.ratings(spark, data_dir).valid),
                        run_path(spark, "tables", "ratings_split"))
    train, test = (split.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    tried = []
    for rank in ranks:
        for regularisation in regularisations:
            model = recommend.train_als(train, rank=rank, regularisation=regularisation)
            n, mse = metrics.mean_squared_error(recommend.predict_ratings(model, test)).first()
            error = float("inf") if mse is None else mse
            if not tried or (error, rank, -regularisation) < min(t[0] for t in tried):
                best = model
            tried.append(((error, rank, -regularisation), n, mse))
    save_models(spark, stable_path(spark, "models", "als_tuned", data_dir), als=best)
    winner = min(t[0] for t in tried)
    return spark.createDataFrame(  # one row per combination
        [(key[1], -key[2], n, mse, key == winner) for key, n, mse in tried],
        "rank INT, regularisation DOUBLE, n_scored BIGINT, mse DOUBLE, best BOOLEAN")


def full_model(spark: SparkSession, data_dir: str) -> ALSModel:
    return _fitted(spark, "als_full", data_dir, inputs.ratings(spark, data_dir).valid)


def train_als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and item factor vectors of the model fitted to all valid ratings."""
    return recommend.factor_table(full_model(spark, data_dir))


def recommend_items_per_user(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every user, the k unrated items with the highest predicted rating."""
    ratings = inputs.ratings(spark, data_dir).valid
    model = full_model(spark, data_dir)
    return recommend.recommend_unrated_items(model.userFactors, model.itemFactors, ratings, k)
