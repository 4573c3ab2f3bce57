"""Mine hard negatives: vectors of other labels that score close to an anchor's positives.

Vectors are turned by a fixed rotation and reduced to one bit a dimension, kept with their length and
their alignment, the part of the vector along its code. For an anchor, counting bits gives the product
with the part of another vector along its code; what the code leaves out is bounded by Cauchy-Schwarz.
So each product has a sure interval. Only pairs whose interval can matter are scored, in whole numbers.

Components are scored as whole 256ths, rounded down. Rows without a label, without a vector or with a
null or non-finite component take no part, nor do those with a component of 2**19 or more, whose
scores would not fit 64 bits. Shorter vectors count as padded with zeros. Equal scores go by ``vec_id``.
An empty table, and anchors without a positive or without a suitable negative, give no rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.columns import written

# Task-side functions travel with their code, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Components in a block of vectors, and in one of anchors. A task compares one block of each at a time.
BLOCK_SIZE, ANCHOR_BLOCK_SIZE = 1 << 19, 1 << 19
#: Anchors whose intervals are held at once.
STEP = 128
#: Tasks that pairs of blocks are dealt to at most.
MOST_TASKS = 10_000
#: Bits that an anchor's rotated components are rounded to.
LEVEL_BITS = 6
#: Sums below this are exact in double precision.
EXACT = 2.0 ** 53


def rotation(n: int) -> np.ndarray:
    """A fixed random rotation of ``n`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(n).standard_normal((n, n)))
    return q * np.sign(np.diag(r))


def whole_components(vector: str | Column) -> Column:
    """Components as whole 256ths, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("int"))


def _usable(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < 2 ** 19, F.lit(False))),
                      F.lit(False))


def indexed(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id, label, v, code, along, length`` of every usable row: the index that searches read."""
    rows = vectors.where(F.col("label").isNotNull() & _usable(F.col(vector))).select(
        F.col("vec_id").cast("long"), F.col("label").cast("int"), whole_components(vector).alias("v"))
    # One number, so that all codes have the same length.
    size = rows.agg(F.max(F.size("v"))).first()[0] or 1

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size)
        for batch in batches:
            v = _matrix(batch["v"], size)
            turned = v @ turn
            bits = np.packbits(turned > 0, axis=1, bitorder="little")
            words = -(-size // 64)
            code = np.zeros((len(v), words * 8), np.uint8)
            code[:, :bits.shape[1]] = bits
            along = np.abs(turned).sum(axis=1) / np.sqrt(size)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], _lists(v.astype(np.int32)), _lists(code.view(np.int64)),
                 pa.array(along), pa.array(np.linalg.norm(v, axis=1))],
                ["vec_id", "label", "v", "code", "along", "length"])

    return rows.mapInArrow(coded, "vec_id long, label int, v array<int>, code array<long>, along double, "
                                  "length double")


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(matrix).ravel()))


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix, padded with zeros."""
    n = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(lists), size))
    row = np.repeat(np.arange(len(lists)), n)
    matrix[row, np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)] = lists.flatten().to_numpy()
    return matrix


class Block:
    """Vectors of one block as arrays."""

    def __init__(self, rows: pa.ListArray):
        rows = rows.flatten()
        names = {f.name: rows.field(f.name) for f in rows.type}
        self.columns = names
        self.vec_id = names["vec_id"].to_numpy()
        self.label = names["label"].to_numpy()
        self.v = names["v"].flatten().to_numpy().reshape(len(self.vec_id), -1)
        self.code = names["code"].flatten().to_numpy().reshape(len(self.vec_id), -1).view(np.uint64)
        self.along = names["along"].to_numpy()
        self.length = names["length"].to_numpy()
        self.exact = self.v.astype(float)
        self.largest = float(np.abs(self.exact).max(initial=0))


def intervals(anchors: Block, rows: Block, part: slice, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sure lower and upper bounds of the products of some anchors with all rows of a block."""
    size = turn.shape[0]
    turned = anchors.exact[part] @ turn
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2 ** LEVEL_BITS - 1), 1e-9)
    level = np.rint((turned - low) / step).astype(np.uint8)
    # The product of the rounded anchor with a code, from counts of common bits per level bit.
    common = np.zeros((len(level), len(rows.code)))
    for bit in range(LEVEL_BITS):
        plane = np.zeros((len(level), rows.code.shape[1] * 8), np.uint8)
        packed = np.packbits(level >> bit & 1, axis=1, bitorder="little")
        plane[:, :packed.shape[1]] = packed
        plane = plane.view(np.uint64)
        for word in range(plane.shape[1]):
            common += np.bitwise_count(plane[:, word, None] & rows.code[None, :, word]) * 2.0 ** bit
    ones = np.bitwise_count(rows.code).sum(axis=1)
    on_code = 2 * (low * ones + step * common) - (low * size + step * level.sum(axis=1, keepdims=True))
    on_code /= np.sqrt(size)
    lost = np.linalg.norm(turned - low - step * level, axis=1, keepdims=True)
    length = anchors.length[part, None]
    # |anchor|^2 minus the least it can have along the code bounds its part across the code.
    across = np.sqrt(np.maximum(length ** 2 - np.maximum(np.abs(on_code) - lost, 0) ** 2, 0))
    rest = np.sqrt(np.maximum(rows.length ** 2 - rows.along ** 2, 0))
    middle = on_code * rows.along
    reach = lost * rows.along + across * rest
    reach += 1e-9 * (length * rows.length + 1)  # rounding of the floating-point sums
    return middle - reach, middle + reach


def _scores(anchors: Block, a: int, rows: Block, at: np.ndarray) -> np.ndarray:
    """Whole-number products of an anchor with some rows of a block."""
    if anchors.largest * rows.largest * rows.v.shape[1] < EXACT:
        return (rows.exact[at] @ anchors.exact[a]).astype(np.int64)
    return rows.v[at].astype(np.int64) @ anchors.v[a].astype(np.int64)


def _best(score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by ``vec_id``."""
    if len(score) > k:
        near = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
        return near[np.lexsort((vec_id[near], -score[near]))[:k]]
    return np.lexsort((vec_id, -score))


def _paired(anchors: DataFrame, rows: DataFrame, search, schema: str) -> DataFrame:
    """Call ``search`` with every block of anchors and every block of rows, spread over all tasks."""
    def number_of_blocks(df: DataFrame, size: int) -> int:
        values = df.agg(F.sum(F.size("v"))).first()[0] or 0
        return max(1, -(-values // size))

    def blocks(df: DataFrame, n: int, name: str) -> DataFrame:
        number = F.pmod(F.xxhash64("vec_id", "v"), F.lit(n)).cast("int")
        return df.groupBy(number.alias(name)).agg(
            F.collect_list(F.struct(*df.columns)).alias(f"{name}_rows"))

    own, other = number_of_blocks(anchors, ANCHOR_BLOCK_SIZE), number_of_blocks(rows, BLOCK_SIZE)
    left = blocks(anchors, own, "anchor").withColumn("vector", F.explode(F.sequence(F.lit(0), F.lit(other - 1))))
    right = blocks(rows, other, "vector")
    # Each block of vectors meets all anchors. Their copies grow with the square of the input and look
    # small to the planner, which would gather them on the driver for a broadcast.
    both = left.hint("merge").join(right, "vector").select("anchor_rows", "vector_rows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                own = Block(batch["anchor_rows"].slice(k, 1))
                others = Block(batch["vector_rows"].slice(k, 1))
                turn = rotation(own.v.shape[1])
                for at in range(0, len(own.vec_id), STEP):
                    part = slice(at, at + STEP)
                    yield search(own, others, part, *intervals(own, others, part, turn))

    return both.repartition(min(own * other, MOST_TASKS)).mapInArrow(run, schema)


def positives(index: DataFrame, anchors: DataFrame, k: int = 5) -> DataFrame:
    """``anchor_id, positive_id, positive_score``: each anchor's ``k`` best other rows of its label."""

    def search(own: Block, rows: Block, part: slice, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
        found = []
        for j, a in enumerate(range(len(own.vec_id))[part]):
            at = np.flatnonzero((rows.label == own.label[a]) & (rows.vec_id != own.vec_id[a]))
            if len(at) > k:  # rows sure to be below k others are not scored
                at = at[high[j, at] >= np.partition(low[j, at], len(at) - k)[len(at) - k]]
            score = _scores(own, a, rows, at)
            best = _best(score, rows.vec_id[at], k)
            found.append((np.full(len(best), own.vec_id[a]), rows.vec_id[at[best]], score[best]))
        return _batch(found, ["anchor_id", "positive_id", "positive_score"])

    pairs = _paired(anchors, index, search, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return pairs.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).drop("n")


def _batch(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10,
                   least: int = 30, most: int = 90, vector: str = "embedding") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    For each anchor and each of its ``n_positives`` best rows of the same label: the ``n_negatives``
    best rows of other labels whose score is between ``least`` and ``most`` percent of the positive's.
    ``is_anchor`` selects anchors by ``vec_id``.
    """
    index = written(indexed(vectors, vector), "vector-index")
    anchors = index.where(is_anchor)
    found = written(positives(index, anchors, n_positives), "positives")
    wanted = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("found"))  # n_positives at most

    def search(own: Block, rows: Block, part: slice, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
        found = []
        lists = own.columns["found"]
        for j, a in enumerate(range(len(own.vec_id))[part]):
            positive = lists[a].as_py()
            scores = [p["positive_score"] for p in positive]
            other = rows.label != own.label[a]
            floor, ceiling = _bounds(min(scores), least, most)[0], _bounds(max(scores), least, most)[1]
            at = np.flatnonzero(other & (high[j] >= floor) & (low[j] <= ceiling))
            score = _scores(own, a, rows, at)
            for p in positive:
                value = p["positive_score"]
                fits = np.flatnonzero((100 * score >= least * value) & (100 * score <= most * value))
                best = fits[_best(score[fits], rows.vec_id[at[fits]], n_negatives)]
                found.append((np.full(len(best), own.vec_id[a]), np.full(len(best), p["positive_id"]),
                              rows.vec_id[at[best]], np.full(len(best), value), score[best]))
        return _batch(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    pairs = _paired(anchors.join(wanted, "vec_id"), index, search,
                    "anchor_id long, positive_id long, negative_id long, positive_score long, "
                    "negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _bounds(positive: int, least: int, most: int) -> tuple[float, float]:
    return least * positive / 100 - 1, most * positive / 100 + 1
