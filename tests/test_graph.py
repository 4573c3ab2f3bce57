"""Graph jobs against brute-force Python versions and small hand-made cases."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tessera.operators import cleaning, suggestions
from tests.brute_force import clean_lists, suggestions as brute_suggestions


def table_rows(folder: str, name: str):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def adjacency_of(spark, rows):
    raw = spark.createDataFrame(rows, "user_id BIGINT, friends STRING")
    return cleaning.parse_friend_lists(raw).valid


# Small graph: 4 lists 9 with no row of its own; 6 has an empty list.
GOLDEN = [(1, "2,3,4,5"), (2, "1,3,4"), (3, "1,2"), (4, "1,2,9"), (5, "1"), (6, "")]


def test_parse_friend_lists_cleans_and_quarantines(spark):
    # Made-up dirty rows: blanks, empty tokens, own id, repeats, a bad token, a second row.
    rows = [(1, " 2,,3,1,3, x12,"), (1, "4"), (2, None), (3, "")]
    checked = cleaning.parse_friend_lists(spark.createDataFrame(rows, "user_id BIGINT, friends STRING"))
    got = {r.user_id: (r.friends, r.degree) for r in checked.valid.collect()}
    assert got == {1: ([2, 3, 4], 3), 2: ([], 0), 3: ([], 0)}
    assert [r.friends for r in checked.rejects.collect()] == [" 2,,3,1,3, x12,"]


@pytest.mark.parametrize("threshold", [None, 3, 40])
@pytest.mark.parametrize("folder", ["sf0.01"])
def test_friend_suggestions_match_brute_force(spark, threshold, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    raw = table_rows(path, "friend_lists")
    expected = brute_suggestions(clean_lists(zip(raw.user_id, raw.friends)))
    adj = cleaning.parse_friend_lists(
        spark.read.parquet(os.path.join(path, "friend_lists.parquet"))).valid
    got = {}
    for r in suggestions.friend_suggestions(adj, 10, threshold).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.suggested_id, r.n_mutual))
    got = {u: [(v, n) for _, v, n in sorted(rows)] for u, rows in got.items()}
    assert got == expected
