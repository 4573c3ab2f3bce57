"""Core levels and influence equal plain versions on graphs with hubs, one-way listings and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tessera.operators import cleaning
from tessera.workspace import kept
from tests.brute_force import clean_lists


def made_up_graph(seed: int, n: int) -> list[tuple[int, str | None]]:
    """Made-up lists: two dense groups, a hub that everyone lists, one that lists everyone, odd rows."""
    rng = random.Random(seed)
    rows: list[tuple[int, str | None]] = []
    for user in range(n):
        group = range(n // 2) if user < n // 2 else range(n // 2, n)
        friends = rng.sample(list(group), rng.randint(0, min(8, n // 3))) + [0] * (user % 3)
        rows.append((user, ",".join(map(str, friends))))
    rows += [(n, ",".join(map(str, range(n)))), (n + 1, None), (n + 2, ""), (1, "2,3,x"), (1, "2,3,x"),
             (n + 3, str(n + 9))]
    return rows


@pytest.fixture(params=[(1, 12), (2, 60), (3, 200)], ids=str)
def graph(request, spark):
    rows = made_up_graph(*request.param)
    raw = spark.createDataFrame(rows, "user_id BIGINT, friends STRING").repartition(3)
    return cleaning.parse_friend_lists(raw).valid, clean_lists(rows)


def test_kept_lists_stay_in_place(spark, capsys):
    lists = kept(spark.range(50).selectExpr("id AS user_id", "array(id + 1) AS friends"), "user_id")
    lists.count()  # they are dealt when first used
    scores = spark.range(50).selectExpr("id AS user_id", "0.5D AS score").hint("merge")
    lists.join(scores, "user_id").explain()
    lists.unpersist()
    assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1  # only the scores move
