"""Shared reviewers and fair ratings equal plain versions on reviews with a hot business and busy reviewers."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tessera.operators import fairness, overlap

REVIEWS = "review_id STRING, user_id STRING, business_id STRING, stars DOUBLE"


def made_up_reviews(seed: int, n: int) -> list[tuple[str, str, str, float]]:
    """Made-up reviews: everyone reviews b0, three users review nearly everything, some rows repeat."""
    rng = random.Random(seed)
    rows = []
    for user in range(n):
        businesses = range(n) if user < 3 else rng.sample(range(n), min(n, rng.randint(1, 5)))
        rows += [(f"r{user}", f"u{user}", f"b{b}", float(rng.randint(1, 5))) for b in {0, *businesses}]
    return rows + rows[: n // 2] + [("x", "lone", "lonely", 3.0)]


@pytest.mark.parametrize("occasional", [0, 2, 4, 1000])
def test_also_reviewed(spark, occasional):
    rows = made_up_reviews(5, 60)
    users: dict[str, set[str]] = {}
    for _, user, business, _ in rows:
        users.setdefault(business, set()).add(user)
    expected = []
    for a, mine in users.items():
        found = [(-len(mine & other) / len(mine | other), -len(mine & other), b)
                 for b, other in users.items() if b != a and mine & other]
        expected += [(a, i + 1, b, -n) for i, (_, n, b) in enumerate(sorted(found)[:10])]
    got = overlap.also_reviewed(spark.createDataFrame(rows, REVIEWS), occasional=occasional).collect()
    assert sorted((r.business_id, r.rank, r.other_id, r.n_shared) for r in got) == sorted(expected)


def test_also_reviewed_in_pieces(spark):
    reviews = spark.createDataFrame(made_up_reviews(8, 60), REVIEWS)
    whole = sorted(overlap.also_reviewed(reviews).collect())
    assert whole == sorted(overlap.also_reviewed(reviews, occasional=2, load=100).collect())


def test_pairs_of_businesses_are_not_shuffled(spark, capsys):
    overlap.also_reviewed(spark.createDataFrame(made_up_reviews(9, 60), REVIEWS)).explain()
    plan = capsys.readouterr().out
    assert "FlatMapGroupsInArrow" in plan and "HashAggregate(keys=[a#" not in plan


@pytest.mark.parametrize("shift", [0.0, 10.0, -3.0])
def test_fair_stars_solve_the_equations(spark, shift):
    rows = [(*r[:3], r[3] + shift) for r in made_up_reviews(6, 50)]
    users, businesses = (sorted({r[i] for r in rows}) for i in (1, 2))
    mean, n = np.mean([r[3] for r in rows]), len(users)
    system, right = np.eye(n + len(businesses)), np.zeros(n + len(businesses))
    for _, user, business, stars in rows:
        u, b = users.index(user), n + businesses.index(business)
        system[[u, b, u, b], [u, b, b, u]] += 1
        right[[u, b]] += stars - mean
    exact = mean + np.linalg.solve(system, right)[n:]
    got = {r.business_id: r.fair_stars for r in
           fairness.fair_business_stars(spark.createDataFrame(rows, REVIEWS)).collect()}
    assert got == pytest.approx(dict(zip(businesses, exact, strict=True)), rel=1e-3)


def test_equal_stars_and_no_reviews(spark):
    rows = [(*r[:3], 4.0) for r in made_up_reviews(7, 10)]
    fair = fairness.fair_business_stars(spark.createDataFrame(rows, REVIEWS)).collect()
    assert {r.fair_stars for r in fair} == {4.0}
    none = spark.createDataFrame([], REVIEWS)
    assert fairness.fair_business_stars(none).collect() == overlap.also_reviewed(none).collect() == []
