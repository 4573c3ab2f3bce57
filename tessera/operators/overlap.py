"""Businesses that share reviewers: exact top-k by overlap, counted where reviewers' lists meet."""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import with_position
from tessera.workspace import materialize, run_path

# Task-side functions travel with their code, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Reviewers of more businesses than this may send their list once for several of them.
OCCASIONAL = 32
#: Entries of reviewers' lists that one task counts together.
LOAD = 10_000_000


def _closest(table: pa.Table, blocks: int, k: int, first: np.ndarray, sizes: np.ndarray) -> pa.Table:
    """``a, b, n_shared, similarity``: for each business of a block, its ``k`` best among one piece of the others.

    Businesses are numbered by rising size: ``sizes[i]`` holds from number ``first[i]`` on.
    """
    row, column, pieces = (table[c][0].as_py() for c in ("row", "column", "pieces"))
    lists = table["reviewed"].combine_chunks()
    flat, length = lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
    user = np.repeat(np.arange(len(length), dtype=np.int32), length)
    met = flat // blocks % pieces == column
    others, n_others = flat[met], np.bincount(user[met], minlength=len(length))
    ends = np.cumsum(n_others)
    own = np.flatnonzero(flat % blocks == row)
    own = own[np.argsort(flat[own], kind="stable")]
    mine, reviewers = flat[own], user[own]
    cut = np.flatnonzero(np.diff(mine, prepend=-1, append=-1))
    found = []
    for lo, hi in zip(cut[:-1], cut[1:]):
        a, users = mine[lo], reviewers[lo:hi]
        n = n_others[users]
        places = np.arange(n.sum()) + np.repeat(ends[users] - np.cumsum(n), n)
        b, shared = np.unique(others[places], return_counts=True)
        b, shared = b[b != a], shared[b != a]
        size_a, size_b = (sizes[np.searchsorted(first, x, side="right") - 1] for x in (a, b))
        similarity = shared / (size_a + size_b - shared)
        if len(b) > k:
            best = similarity >= np.partition(similarity, -k)[-k]
            b, shared, similarity = b[best], shared[best], similarity[best]
        best = np.lexsort((b, -shared, -similarity))[:k]
        found.append((np.full(len(best), a), b[best], shared[best], similarity[best]))
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.float64()))],
                    names=["a", "b", "n_shared", "similarity"])


def also_reviewed(reviews: DataFrame, k: int = 10, occasional: int = OCCASIONAL, load: int = LOAD) -> DataFrame:
    """``business_id, rank, other_id, n_shared, similarity``: the k others with the most similar reviewers.

    Similarity is the share of the reviewers of either business who reviewed both; ties go to more
    common reviewers, then to the lower id. Businesses are dealt into blocks, at least ``occasional``
    of them. Each reviewer's list goes once to every block that it touches, and pairs are counted
    there, so they are never written or shuffled. A block whose lists have more than ``load`` entries
    is compared with the other businesses piece by piece.
    """
    spark = reviews.sparkSession
    cells = materialize(reviews.select("business_id", "user_id").dropna().distinct(),
                        run_path(spark, "tables", "reviewers"))
    # Numbers rise with size and then id: they settle ties, and a few bounds tell the size of each.
    numbered = with_position(cells.groupBy("business_id").agg(F.count(F.lit(1)).alias("size")),
                             [F.col("size"), F.col("business_id")], "number").withColumn(
        "number", F.col("number").cast("int"))
    bounds = sorted(numbered.groupBy("size").agg(F.min("number").alias("first")).collect())
    sizes, first = np.array(bounds, np.int64).reshape(-1, 2).T

    lists = materialize(
        cells.join(numbered, "business_id").groupBy("user_id").agg(F.collect_list("number").alias("reviewed"))
        .where(F.size("reviewed") > 1).select("reviewed"), run_path(spark, "tables", "reviewed"))
    pairs = lists.agg(F.sum(F.size("reviewed").cast("double") ** 2)).first()[0] or 0
    blocks = max(occasional, math.ceil(pairs / load), 1)
    touched = F.explode(F.array_distinct(F.transform("reviewed", lambda x: x % blocks))).alias("row")
    pieces = lists.select(F.size("reviewed").alias("n"), touched).groupBy("row").agg(
        F.ceil(F.sum("n") / load).cast("int").alias("pieces"))
    sent = lists.select("reviewed", touched).join(F.broadcast(pieces), "row").select(
        "row", "pieces", "reviewed", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("column"))
    needed = F.filter("reviewed", lambda x: (x % blocks == F.col("row"))
                      | (F.floor(x / blocks) % F.col("pieces") == F.col("column")))
    sent = sent.withColumn("reviewed", F.when(F.col("pieces") == 1, F.col("reviewed")).otherwise(needed))

    def closest(table: pa.Table) -> pa.Table:
        return _closest(table, blocks, k, first, sizes)

    found = sent.groupBy("row", "column").applyInArrow(closest, "a int, b int, n_shared long, similarity double")
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), F.desc("n_shared"), "b")
    best = found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    names = numbered.select("number", "business_id")
    return best.join(names.toDF("a", "business_id"), "a").join(names.toDF("b", "other_id"), "b").select(
        "business_id", "rank", "other_id", "n_shared", "similarity")
