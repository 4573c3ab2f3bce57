"""Profile-based operators: ages, postal addresses and the average age of a user's friends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import age_in_years, parse_month_day_year
from tessera.functions.text import postal_address
from tessera.operators.ordering import top_k, with_position

# Date on which ages are measured unless the caller gives another.
DEFAULT_AS_OF = dt.date(2020, 7, 1)


def user_ages(profiles: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """``user_id, dob, birth_date, age`` from canonical profiles."""
    birth = parse_month_day_year(F.col("dob"))
    return profiles.select("user_id", "dob", birth.alias("birth_date")) \
        .withColumn("age", age_in_years(F.col("birth_date"), as_of))


def postal_addresses(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "user_id", postal_address(F.col("address"), F.col("city"), F.col("state")).alias(
            "postal_address"))


def average_friend_age(adjacency: DataFrame, profiles: DataFrame,
                       as_of: dt.date | str = DEFAULT_AS_OF, min_degree: int = 2) -> DataFrame:
    """``user_id, avg_age`` for users with at least ``min_degree`` friends and a positive result.

    avg_age = (sum of known friend ages) div (list size): friends without a profile or a
    usable birth date add nothing but still count, and the division truncates. Ages are
    computed once per user before the join, not once per listing.
    """
    ages = user_ages(profiles, as_of).select(F.col("user_id").alias("friend_id"), "age")
    listings = adjacency.where(F.col("degree") >= min_degree).select(
        "user_id", "degree", F.explode("friends").alias("friend_id"))
    sums = listings.join(ages, "friend_id", "left").groupBy("user_id", "degree").agg(
        F.sum(F.coalesce("age", F.lit(0))).alias("total"))
    avg_age = F.expr("total div degree").cast("int")
    return sums.select("user_id", avg_age.alias("avg_age")).where(F.col("avg_age") > 0)


def friend_age_ranking(adjacency: DataFrame, profiles: DataFrame,
                       as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Every qualifying user with its 1-based position in ascending (avg_age, user_id)."""
    ages = average_friend_age(adjacency, profiles, as_of)
    ranked = with_position(ages, [F.col("avg_age"), F.col("user_id")])
    return ranked.select("position", "user_id", "avg_age")


def youngest_friend_circles(ranking: DataFrame, profiles: DataFrame, k: int = 15) -> DataFrame:
    """The k users with the youngest friends, from a saved ranking, with their postal address."""
    best = top_k(ranking.where(F.col("position") <= k), k, [F.col("position")])
    addresses = postal_addresses(profiles)
    return (best.join(addresses, "user_id", "left")
            .select("rank", "user_id", F.col("postal_address").alias("address"), "avg_age")
            .orderBy("rank"))
