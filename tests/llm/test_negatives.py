"""Hard negatives equal those of scoring all pairs in plain numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import negatives
from tessera.llm.columns import written


def expected(rows, n_positives=5, n_negatives=10):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if label is not None and v is not None
              and all(x is not None and math.isfinite(x) and abs(x) < 2 ** 19 for x in v)]
    result = set()
    for anchor, own, label in usable:
        if anchor % 3:
            continue
        scored = sorted(((-sum(a * b for a, b in zip(own, v)), i, other) for i, v, other in usable if i != anchor))
        for s, positive, _ in [r for r in scored if r[2] == label][:n_positives]:
            fits = [(i, -t) for t, i, other in scored if other != label and 30 * -s <= 100 * -t <= 90 * -s]
            result |= {(anchor, positive, rank + 1, i, -s, t)
                       for rank, (i, t) in enumerate(fits[:n_negatives])}
    return result


@pytest.mark.parametrize(("n", "size", "scale"), [(150, 64, 0.1), (90, 70, 3.0), (120, 3, 1.0), (60, 5, 300_000.0)])
def test_equal_to_scoring_all_pairs(spark, monkeypatch, n, size, scale):
    monkeypatch.setattr(negatives, "BLOCK_SIZE", 40 * size)  # several blocks
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK_SIZE", 15 * size)
    rng = np.random.default_rng(n)
    centres = rng.standard_normal((4, size))
    rows = [(i, (scale * (centres[i % 4] + rng.standard_normal(size))).tolist(), int(rng.integers(0, 3)))
            for i in range(n)]
    rows += [(n + k, rows[k % 5][1], k % 3) for k in range(30)]  # equal vectors
    rows += [(500, None, 1), (501, [None] * size, 1), (502, [math.nan] * size, 1), (503, [math.inf] * size, 1),
             (504, rows[0][1], None), (505, [], 1), (507, rows[0][1][:2], 1), (510, [0.0] * size, 2),
             (513, [2.0 ** 19] * size, 2)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows],
                                    "vec_id long, embedding array<double>, label int, v string").repartition(3)
    found = [tuple(r) for r in negatives.hard_negatives(vectors, F.col("vec_id") % 3 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows)


def test_copies_of_anchors_are_not_broadcast(spark, capsys):
    vectors = spark.createDataFrame([(i, [1.0, i / 9], i % 2) for i in range(9)],
                                    "vec_id long, embedding array<double>, label int")
    index = written(negatives.indexed(vectors), "vector-index")  # the planner knows the size of files
    negatives.positives(index, index).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_nothing_to_mine(spark):
    vectors = spark.createDataFrame([(0, [1.0, 2.0], 1), (1, [1.0, 2.0], 2)],
                                    "vec_id long, embedding array<double>, label int")
    assert negatives.hard_negatives(vectors, F.lit(True)).collect() == []
    assert negatives.hard_negatives(vectors.where("false"), F.lit(True)).collect() == []


def test_intervals_hold_and_narrow(spark):
    rng = np.random.default_rng(1)
    v = rng.standard_normal((200, 64)) * 0.2
    rows = [(i, x.tolist(), 1) for i, x in enumerate(v)]
    index = negatives.indexed(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    packed = index.agg(F.collect_list(F.struct(*index.columns)).alias("rows")).toArrow()["rows"].chunk(0)
    block = negatives.Block(packed)
    low, high = negatives.intervals(block, block, slice(0, 200), negatives.rotation(64))
    exact = block.exact @ block.exact.T
    assert (low <= exact).all() and (exact <= high).all()
    lengths = np.outer(block.length, block.length)
    assert np.mean((high - low) / (2 * lengths)) < 0.75  # the bound without codes is 1
