"""What was known about an item and a user just before each rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _with_past(ratings: DataFrame, name: str) -> DataFrame:
    """Add ``<name>_n_before`` and ``<name>_mean_before`` over earlier ratings with the same ``<name>_id``.

    Totals of earlier days are added to what the same day held before, so that the ratings of a popular
    item are sorted day by day, in many tasks.
    """
    key = f"{name}_id"
    dated = ratings.withColumn("_day", F.to_date("rated_at"))
    days = dated.groupBy(key, "_day").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "_day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_n"),
                       F.coalesce(F.sum("s").over(earlier), F.lit(0.0)).alias("_s"))
    same_day = Window.partitionBy(key, "_day").orderBy(F.unix_micros("rated_at")).rangeBetween(
        Window.unboundedPreceding, -1)
    n = F.col("_n") + F.count(F.lit(1)).over(same_day)
    total = F.col("_s") + F.coalesce(F.sum("rating").over(same_day), F.lit(0.0))
    return (dated.join(days, [key, "_day"]).withColumn(f"{name}_n_before", n)
            .withColumn(f"{name}_mean_before", F.when(F.col(f"{name}_n_before") > 0, total / F.col(f"{name}_n_before")))
            .drop("_day", "_n", "_s"))


def ratings_with_history(ratings: DataFrame) -> DataFrame:
    """Each rating with the number and mean of all strictly earlier ones of its item and of its user.

    ``ratings`` has ``user_id, item_id, rated_at, rating``. Ratings of the same microsecond don't count for
    each other; repeated rows stay and each counts for later ones.
    """
    return _with_past(_with_past(ratings, "item"), "user").select(
        "user_id", "item_id", "rated_at", "rating", "item_n_before", "item_mean_before", "user_n_before",
        "user_mean_before")
