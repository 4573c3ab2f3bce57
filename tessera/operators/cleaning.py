"""Validation and canonicalisation of the raw tables.

Each cleaner keeps malformed rows in a rejects DataFrame instead of failing the job, and
reduces repeated or conflicting copies with one partial aggregate per key, so that a key
holding a large share of the rows is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import blank_to_null, decimal_number, stripped, whole_number
from tessera.operators import Checked
from tessera.sources.schemas import PROFILE_FIELDS


def _friend_tokens(friends: Column) -> Column:
    """Comma-separated tokens, trimmed, with empty ones removed."""
    return F.filter(F.transform(F.split(F.coalesce(friends, F.lit("")), ","),
                                stripped),
                    lambda t: t != "")


def parse_friend_lists(raw: DataFrame) -> Checked:
    """Raw ``user_id, friends`` text rows to one clean friend set per user.

    ``valid`` has ``user_id, friends ARRAY<BIGINT>, degree INT``: the ascending union of the
    valid ids of all rows of a user, without the user's own id; a user whose rows hold no id
    gets an empty array. ``rejects`` holds the raw rows that carried a non-numeric token.
    """
    tokens = raw.select("user_id", "friends", _friend_tokens(F.col("friends")).alias("tokens"))
    rejects = tokens.where(F.exists("tokens", lambda t: whole_number(t).isNull())) \
        .select("user_id", "friends")
    edges = tokens.select(
        "user_id", F.explode_outer(F.transform("tokens", whole_number)).alias("friend_id"))
    edges = edges.withColumn(
        "friend_id", F.when(F.col("friend_id") != F.col("user_id"), F.col("friend_id")))
    valid = (edges.groupBy("user_id")
             .agg(F.array_sort(F.collect_set("friend_id")).alias("friends"))
             .withColumn("degree", F.size("friends")))
    return Checked(valid, rejects)


def friend_edges(adjacency: DataFrame) -> DataFrame:
    """Directed listings ``user_id, friend_id`` of clean friend lists."""
    return adjacency.select("user_id", F.explode("friends").alias("friend_id"))


def _null_last_key(cols: list[str]) -> Column:
    """A struct that orders rows field by field, in binary string order, nulls after values."""
    parts = []
    for name in cols:
        parts += [F.col(name).isNull().alias(f"{name}_missing"), F.col(name).alias(name)]
    return F.struct(*parts)


def clean_user_profiles(raw: DataFrame) -> DataFrame:
    """One canonical profile per user: trimmed fields, and the smallest copy when copies differ."""
    trimmed = raw.select("user_id", *[blank_to_null(F.col(c)).alias(c) for c in PROFILE_FIELDS])
    kept = trimmed.groupBy("user_id").agg(F.min(_null_last_key(PROFILE_FIELDS)).alias("p"))
    return kept.select("user_id", *[F.col(f"p.{c}").alias(c) for c in PROFILE_FIELDS])


def well_formed_businesses(raw: DataFrame) -> Checked:
    """Business rows with a non-empty category field; a null address counts as empty text."""
    ok = F.col("categories").isNotNull() & (F.col("categories") != "")
    valid = raw.where(ok).select(
        "business_id", F.coalesce("full_address", F.lit("")).alias("full_address"), "categories")
    return Checked(valid, raw.where(~ok))


def business_details(well_formed: DataFrame) -> DataFrame:
    """One row per business id: the copy with the smallest ``(full_address, categories)``."""
    kept = well_formed.groupBy("business_id").agg(
        F.min(F.struct("full_address", "categories")).alias("b"))
    return kept.select("business_id", "b.full_address", "b.categories")


def clean_reviews(raw: DataFrame) -> Checked:
    """Reviews whose stars parse as a finite decimal number, with stars as DOUBLE."""
    parsed = raw.withColumn("stars_value", decimal_number(F.col("stars")))
    valid = parsed.where(F.col("stars_value").isNotNull()).select(
        "review_id", "user_id", "business_id", F.col("stars_value").alias("stars"))
    return Checked(valid, parsed.where(F.col("stars_value").isNull()).drop("stars_value"))


def timed_ratings(raw: DataFrame) -> Checked:
    """Complete rating rows (rating and time present), as ``user_id, item_id, rated_at, rating``."""
    ok = F.col("rating").isNotNull() & F.col("rated_at").isNotNull()
    return Checked(raw.where(ok).select("user_id", "item_id", "rated_at", "rating"), raw.where(~ok))


def clean_ratings(raw: DataFrame) -> Checked:
    """The complete rating rows as ``user_id, item_id, rating``."""
    checked = timed_ratings(raw)
    return Checked(checked.valid.drop("rated_at"), checked.rejects)
