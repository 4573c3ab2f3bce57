"""Explicit-feedback matrix factorisation (MLlib ALS) and what is built on it."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ordering import with_position
from tessera.operators.splits import seeded_split

# Task-side functions travel with their code, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Factor model settings: rank, alternating rounds, regularisation and seed.
RANK = 30
MAX_ITER = 15
REG_PARAM = 0.01
ALS_SEED = 42
# Split of the valid ratings into training and test parts.
SPLIT_WEIGHTS = (0.6, 0.4)
SPLIT_SEED = 12345


def ratings_split(ratings: DataFrame, weights=SPLIT_WEIGHTS, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` = 'train' or 'test', fixed by the seed, the row and its number among equals.

    Equal rows are numbered, so that each of them is dealt independently.
    """
    equal = Window.partitionBy(*ratings.columns).orderBy(F.lit(1))
    numbered = ratings.withColumn("_copy", F.row_number().over(equal))
    return seeded_split(numbered, weights, ["train", "test"], seed).drop("_copy")


#: User and item blocks of the factor model: at least this many, and one for so many ratings.
MIN_BLOCKS, BLOCK_RATINGS = 10, 2_000_000


def als_estimator(seed: int = ALS_SEED, rank: int = RANK, regularisation: float = REG_PARAM,
                  blocks: int = MIN_BLOCKS) -> ALS:
    return ALS(rank=rank, maxIter=MAX_ITER, regParam=regularisation, seed=seed,
               numUserBlocks=blocks, numItemBlocks=blocks,
               userCol="user_id", itemCol="item_id", ratingCol="rating",
               coldStartStrategy="drop", checkpointInterval=5)


def train_als(ratings: DataFrame, seed: int = ALS_SEED, rank: int = RANK,
              regularisation: float = REG_PARAM) -> ALSModel:
    blocks = max(MIN_BLOCKS, ratings.count() // BLOCK_RATINGS)
    return als_estimator(seed, rank, regularisation, blocks).fit(ratings)


def predict_ratings(model: ALSModel, rows: DataFrame) -> DataFrame:
    """Predictions for rows whose user and item the model knows; the others are dropped."""
    return model.transform(rows).select("user_id", "item_id", "rating",
                                        F.col("prediction").cast("double"))


def factor_table(model: ALSModel) -> DataFrame:
    """``kind, id, factors``: one row per user ('user') and per item ('item')."""
    users = model.userFactors.select(F.lit("user").alias("kind"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), "id", "features")
    return users.unionByName(items).select(
        "kind", F.col("id").cast("int"), F.col("features").cast(T.ArrayType(T.FloatType())).alias(
            "factors"))


def join_ratings_predictions(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Inner join on (user_id, item_id); repeated rating rows repeat."""
    return ratings.join(predictions.select("user_id", "item_id", "prediction"),
                        ["user_id", "item_id"]).select("user_id", "item_id", "rating", "prediction")


#: Users that a task serves together, and items whose factors it holds at once.
USER_BLOCK, ITEM_BLOCK = 4096, 2048
RECOMMENDATIONS = "user_id INT, rank INT, item_id INT, score FLOAT"


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column indices of each row's k largest finite scores, ties by lower column.

    Rows come out in order, and inside a row by falling score.
    """
    n_rows, n_cols = scores.shape
    kk = min(k, n_cols)
    if kk == 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    kth = -np.partition(-scores, kk - 1, axis=1)[:, kk - 1]
    rows, cols = np.nonzero((scores >= kth[:, None]) & np.isfinite(scores))
    order = np.lexsort((cols, -scores[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    keep = rank < k
    return rows[keep], cols[keep]


def _rows(column) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, factors, and for each known rating the row and the item, of one collected block."""
    block = column.flatten()
    rated = block.field("rated")
    n = rated.value_lengths().to_numpy(zero_copy_only=False)
    factors = block.field("features").flatten().to_numpy(zero_copy_only=False).reshape(len(block), -1)
    return (block.field("id").to_numpy(), factors.astype(np.float32), np.repeat(np.arange(len(block)), n),
            rated.flatten().to_numpy(zero_copy_only=False))


class _Best:
    """The best items so far of a block of users."""

    def __init__(self, column, k: int):
        self.users, self.factors, self.rated_row, self.rated_item = _rows(column)
        self.length = np.linalg.norm(self.factors, axis=1)
        self.k = k
        self.least = np.full(len(self.users), -np.inf, np.float32)
        self.row, self.item = np.empty(0, np.int64), np.empty(0, np.int64)
        self.score = np.empty(0, np.float32)

    def offer(self, column) -> None:
        """Score a block of items for all users that its longest vector could still serve."""
        items, factors, _, _ = _rows(column)
        reach = self.length * np.linalg.norm(factors, axis=1).max()
        open_rows = np.flatnonzero(reach * (1 + 1e-4) + 1e-6 >= self.least)
        if not len(open_rows):
            return
        order = np.argsort(items)
        items, scores = items[order], self.factors[open_rows] @ factors[order].T
        at = np.minimum(np.searchsorted(items, self.rated_item), len(items) - 1)
        place = np.full(len(self.users), -1)
        place[open_rows] = np.arange(len(open_rows))
        known = (items[at] == self.rated_item) & (place[self.rated_row] >= 0)
        scores[place[self.rated_row[known]], at[known]] = -np.inf
        row, column_at = top_k_per_row(scores, self.k)
        row_all = np.concatenate([self.row, open_rows[row]])
        item_all = np.concatenate([self.item, items[column_at]])
        score_all = np.concatenate([self.score, scores[row, column_at]])
        order = np.lexsort((item_all, -score_all, row_all))
        row_all = row_all[order]
        rank = np.arange(len(row_all)) - np.searchsorted(row_all, row_all)
        kept = order[rank < self.k]
        self.row, self.item, self.score = row_all[rank < self.k], item_all[kept], score_all[kept]
        last = rank == self.k - 1
        self.least[row_all[last]] = score_all[order[last]]

    def table(self):
        import pyarrow as pa

        rank = np.arange(len(self.row)) - np.searchsorted(self.row, self.row) + 1
        return pa.RecordBatch.from_arrays(
            [pa.array(self.users[self.row].astype(np.int32)), pa.array(rank.astype(np.int32)),
             pa.array(self.item.astype(np.int32)), pa.array(self.score)],
            ["user_id", "rank", "item_id", "score"])


def recommend_unrated_items(users: DataFrame, items: DataFrame, ratings: DataFrame, k: int = 10,
                            user_block: int = USER_BLOCK, item_block: int = ITEM_BLOCK) -> DataFrame:
    """``user_id, rank, item_id, score``: each user's k unrated items with the highest product of factors.

    ``users`` and ``items`` have ``id, features``. Items lie in blocks from the longest factor vectors to
    the shortest, and a task meets them in this order, one at a time. No product exceeds that of
    the lengths, so a user leaves the search once no later item can be among its best k. Equal scores
    go to the lower item. Factors never pass through the driver.
    """
    none = F.array().cast("array<int>")
    rated = ratings.groupBy(F.col("user_id").alias("id")).agg(F.collect_set("item_id").alias("rated"))
    parts = max(1, -(-users.count() // user_block))
    own = users.join(rated, "id", "left").select(
        F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"),
        F.struct("id", "features", F.coalesce("rated", none).alias("rated")).alias("row")
    ).groupBy("part").agg(F.collect_list("row").alias("rows")).withColumn("block", F.lit(0).cast("long"))
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    ranked = with_position(items.select("id", "features", length.alias("length")), [F.desc("length"), F.col("id")])
    blocks = ranked.groupBy(F.ceil(F.col("position") / item_block).alias("block")).agg(
        F.collect_list(F.struct("id", "features", none.alias("rated"))).alias("rows"))
    copied = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    met = own.unionByName(copied).repartition(parts, "part").sortWithinPartitions("part", "block")

    def run(batches):
        best = None
        for batch in batches:
            for at in range(batch.num_rows):
                if batch["block"][at].as_py() == 0:
                    if best is not None:
                        yield best.table()
                    best = _Best(batch["rows"].slice(at, 1), k)
                    part = batch["part"][at].as_py()
                elif best is not None and batch["part"][at].as_py() == part:
                    best.offer(batch["rows"].slice(at, 1))
        if best is not None:
            yield best.table()

    return met.select("part", "block", "rows").mapInArrow(run, RECOMMENDATIONS)
