"""Property checks on random small graphs, and plan checks of the heavier jobs."""

from __future__ import annotations

import contextlib
import io
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import cleaning
from tessera.operators.ordering import training_parts
from tessera.plans import graph_jobs

edges = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), max_size=40)


def adjacency_from(spark, pairs):
    lists: dict[int, set[int]] = {}
    for a, b in pairs:
        lists.setdefault(a, set()).add(b)
    rows = [(u, ",".join(str(f) for f in sorted(fs))) for u, fs in lists.items()]
    return lists, cleaning.parse_friend_lists(
        spark.createDataFrame(rows, "user_id BIGINT, friends STRING")).valid


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_filters_reach_the_scan(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = _plan(graph_jobs.select_friend_lists(spark, folder, [1, 2]))
    scan = plan[plan.index("Scan parquet"):]
    assert "PushedFilters: [" in scan and "In(user_id, [1,2])" in scan


tokens = st.lists(st.sampled_from(["1", " 2", "3 ", "", "x9", "-4", "+5", "12", "99999999999999999999"]),
                  max_size=8)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.integers(0, 5), tokens), max_size=8))
def test_parse_friend_lists_matches_plain_python(spark, rows):
    from tests.brute_force import clean_lists
    raw = [(u, ",".join(t) if t else None) for u, t in rows]
    expected = clean_lists(raw)
    df = spark.createDataFrame(raw, "user_id BIGINT, friends STRING")
    got = {r.user_id: set(r.friends) for r in cleaning.parse_friend_lists(df).valid.collect()}
    assert got == expected


def test_training_parts_of_large_tables_do_not_grow():
    assert [training_parts(n) for n in (0, 255, 600, 2000)] == [1, 1, 2, 7]
    assert training_parts(10 ** 6) == training_parts(10 ** 9)
