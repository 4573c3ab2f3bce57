"""Clean inputs shared by the jobs, each derived from one raw table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import Checked, cleaning
from tessera.sources.tables import read_table
from tessera.workspace import checkpoint_root


def reused(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for clean inputs that a job reads several times, so that the raw table is scanned
    and aggregated once instead of once per use.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def friend_lists(spark: SparkSession, data_dir: str) -> Checked:
    return cleaning.parse_friend_lists(read_table(spark, data_dir, "friend_lists"))


def adjacency(spark: SparkSession, data_dir: str, reuse: bool = True) -> DataFrame:
    """Clean friend lists: ``user_id, friends, degree``.

    With ``reuse`` the table is computed once per job. Jobs that look up a few given users
    pass ``reuse=False``: their ``user_id`` filter then reaches the Parquet scan and only
    those users' rows are read.
    """
    valid = friend_lists(spark, data_dir).valid
    return reused(valid) if reuse else valid


def profiles(spark: SparkSession, data_dir: str, reuse: bool = True) -> DataFrame:
    """Canonical profiles, one per user id (computed once per job with ``reuse``)."""
    canonical = cleaning.clean_user_profiles(read_table(spark, data_dir, "profiles"))
    return reused(canonical) if reuse else canonical


def businesses(spark: SparkSession, data_dir: str) -> Checked:
    return cleaning.well_formed_businesses(read_table(spark, data_dir, "businesses"))


def reviews(spark: SparkSession, data_dir: str) -> Checked:
    return cleaning.clean_reviews(read_table(spark, data_dir, "reviews"))


def ratings(spark: SparkSession, data_dir: str) -> Checked:
    return cleaning.clean_ratings(read_table(spark, data_dir, "ratings"))
