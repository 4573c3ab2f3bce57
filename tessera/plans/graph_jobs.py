"""Friend-graph jobs over the ``friend_lists`` and ``profiles`` tables of a data folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cleaning, graph, people, standing, suggestions
from tessera.plans import inputs
from tessera.sources.reports import write_text_report
from tessera.sources.tables import read_table
from tessera.workspace import materialize, run_path

# Pairs whose shared friends are listed unless the caller names others.
DEFAULT_PAIRS = [(0, 1), (1, 29826), (20, 28193), (6222, 19272), (28041, 28056)]
# The two users whose shared friends' names and cities are listed by default.
DEFAULT_PROFILE_PAIR = (422, 415)


def parse_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean friend lists, written as a table beside the quarantined raw rows."""
    checked = inputs.friend_lists(spark, data_dir)
    out = run_path(spark, "tables", "friend_lists")
    checked.rejects.write.parquet(f"{out}/rejects")
    return materialize(checked.valid, f"{out}/clean")


def clean_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical, trimmed profile per user id, written as a table."""
    out = run_path(spark, "tables", "profiles")
    return materialize(inputs.profiles(spark, data_dir, reuse=False), f"{out}/clean")


def mutual_friends_for_pairs(spark: SparkSession, data_dir: str,
                             pairs: Iterable[tuple[int, int]] = DEFAULT_PAIRS) -> DataFrame:
    """Friends shared by each given pair (a missing list counts as empty); writes ``a_b<TAB>f1,f2`` lines."""
    result = graph.mutual_friends_for_pairs(inputs.adjacency(spark, data_dir, reuse=False), pairs)
    out = run_path(spark, "reports", "mutual_friends_for_pairs")
    saved = materialize(result, f"{out}/table")
    write_text_report(saved, f"{out}/report", "mutual_friends")
    return saved


def top_mutual_friend_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k friend pairs with most mutual friends, with the shared ids; writes a ranked report."""
    result = graph.top_mutual_friend_pairs(inputs.adjacency(spark, data_dir), k)
    out = run_path(spark, "reports", "top_mutual_friend_pairs")
    saved = materialize(result, f"{out}/table")
    write_text_report(saved, f"{out}/report", "top_mutual_pairs", order_by="rank")
    return saved


def mutual_friend_profiles(spark: SparkSession, data_dir: str,
                           pair: tuple[int, int] = DEFAULT_PROFILE_PAIR) -> DataFrame:
    """First name and city of each friend two users share, as structs and as ``[name:city,...]``.

    Only the two users' friend lists are read, and only the shared friends' raw profile rows
    go into the canonical profile step.
    """
    out = run_path(spark, "reports", "mutual_friend_profiles")
    shared = materialize(
        graph.mutual_friends_for_pairs(inputs.adjacency(spark, data_dir, reuse=False), [pair]),
        f"{out}/pair")
    raw = read_table(spark, data_dir, "profiles").join(
        F.broadcast(graph.mutual_ids(shared)), "user_id", "left_semi")
    result = graph.name_mutual_friends(shared, cleaning.clean_user_profiles(raw))
    saved = materialize(result, f"{out}/table")
    write_text_report(saved, f"{out}/report", "mutual_profiles")
    return saved


def friend_age_ranking(spark: SparkSession, data_dir: str,
                       as_of: dt.date | str = people.DEFAULT_AS_OF) -> DataFrame:
    """Every user with two or more friends, ranked by the truncated mean age of those friends."""
    return people.friend_age_ranking(inputs.adjacency(spark, data_dir),
                                     inputs.profiles(spark, data_dir), as_of)


def youngest_friend_circles(spark: SparkSession, data_dir: str,
                            as_of: dt.date | str = people.DEFAULT_AS_OF, k: int = 15) -> DataFrame:
    """Saves the full age ranking, then reports the k users with the youngest friends."""
    out = run_path(spark, "reports", "youngest_friend_circles")
    ranking = materialize(friend_age_ranking(spark, data_dir, as_of), f"{out}/ranking")
    result = people.youngest_friend_circles(ranking, inputs.profiles(spark, data_dir), k)
    saved = materialize(result, f"{out}/table")
    write_text_report(saved, f"{out}/report", "youngest_circles", order_by="rank")
    return saved


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual-friend count of every friend pair, zeros kept; writes ``smaller_larger : count`` lines."""
    result = graph.mutual_friend_counts(inputs.adjacency(spark, data_dir))
    out = run_path(spark, "reports", "mutual_friend_counts")
    saved = materialize(result, f"{out}/table")
    write_text_report(saved, f"{out}/report", "mutual_counts")
    return saved


def top_pairs_with_profiles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k pairs with most mutual friends (zeros may qualify) with both users' names and addresses.

    The k winning pairs (a top-k result of at most k rows) are taken as a small table; only
    the raw profile rows of their users are read, through a filter that reaches the scan.
    """
    best = graph.top_pairs_by_count(inputs.adjacency(spark, data_dir), k)
    rows = best.collect()  # at most k rows
    winners = spark.createDataFrame(rows, best.schema)
    ids = sorted({r.user_a for r in rows} | {r.user_b for r in rows})
    raw = read_table(spark, data_dir, "profiles").where(F.col("user_id").isin(ids))
    result = graph.attach_pair_profiles(winners, cleaning.clean_user_profiles(raw))
    out = run_path(spark, "reports", "top_pairs_with_profiles")
    saved = materialize(result, f"{out}/table")
    write_text_report(saved, f"{out}/report", "pair_profiles", order_by="rank")
    return saved


def user_ages(spark: SparkSession, data_dir: str,
              as_of: dt.date | str = people.DEFAULT_AS_OF) -> DataFrame:
    """Whole-year age on ``as_of`` from the month/day/year birth date, null when it does not parse."""
    return people.user_ages(inputs.profiles(spark, data_dir, reuse=False), as_of)


def postal_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street, city and state joined by commas, per user."""
    return people.postal_addresses(inputs.profiles(spark, data_dir, reuse=False))


def friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each friend pair once, with its ``a_b`` key and whether both users list each other."""
    return graph.friend_pairs(inputs.adjacency(spark, data_dir, reuse=False))


def users_with_min_degree(spark: SparkSession, data_dir: str, min_degree: int = 2) -> DataFrame:
    """Users whose clean list holds at least ``min_degree`` friends."""
    return graph.users_with_min_degree(inputs.adjacency(spark, data_dir, reuse=False), min_degree)


def select_friend_lists(spark: SparkSession, data_dir: str,
                        user_ids: Iterable[int] = (0, 1, 2, 3, 4, 5, 6, 7, 8, 9)) -> DataFrame:
    """Clean lists of the given users that have a row (the id filter reaches the scan)."""
    return graph.select_friend_lists(inputs.adjacency(spark, data_dir, reuse=False), user_ids)


def pair_friend_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each friend pair, every id of the two merged lists and how many lists hold it."""
    return graph.pair_friend_multiplicity(inputs.adjacency(spark, data_dir))


def one_way_friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings not returned by a friend who has a list: checks the symmetry graph jobs assume."""
    return graph.one_way_friend_edges(inputs.adjacency(spark, data_dir))


def dangling_friend_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids named as friends that have no list row, with how many users name them."""
    return graph.dangling_friend_ids(inputs.adjacency(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of users per clean-list size, to size hubs and skew."""
    return graph.degree_distribution(inputs.adjacency(spark, data_dir, reuse=False))


def triangles_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree and number of friend triangles of every user in the undirected graph."""
    return graph.triangles_per_user(inputs.adjacency(spark, data_dir))


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct users within two friendship steps of each user."""
    return graph.approx_two_hop_reach(inputs.adjacency(spark, data_dir))


def friend_core_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each user sits in the tightly knit core of the friend graph."""
    return standing.friend_core_levels(inputs.adjacency(spark, data_dir))


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's influence, where being listed by influential members counts for more."""
    return standing.user_influence(inputs.adjacency(spark, data_dir))


def friend_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every user, the k non-friends who share the most friends with them."""
    return suggestions.friend_suggestions(inputs.adjacency(spark, data_dir), k)
