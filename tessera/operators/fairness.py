"""Business ratings with the leniency of their reviewers evened out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.workspace import kept, materialize, run_path

#: Relative error allowed for each rating.
TOLERANCE = 1e-3


def _through_reviewers(cells: DataFrame, by_user: DataFrame, values: DataFrame) -> DataFrame:
    """``business_id, back``: values of businesses, averaged by their reviewers and summed up again.

    ``by_user`` holds the cells once more, where the means of their reviewers arrive.
    """
    met = cells.join(values.select("business_id", "value"), "business_id").groupBy("user_id").agg(
        (F.sum(F.col("n") * F.col("value")) / (F.max("n_user") + 1)).alias("mean"))
    return by_user.join(met, "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("mean")).alias("back"))


def fair_business_stars(reviews: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``business_id, n_reviews, fair_stars``: the mean of all stars plus the merit of the business.

    A reviewer's leniency is the sum of what its stars exceed mean and merit by, over its reviews plus
    one; a business's merit is the same with leniency in place of merit. With leniency eliminated, this is
    one symmetric linear system over the businesses, solved by conjugate gradients. Its smallest
    eigenvalue is at least one, so no merit is further from its exact value than the length of the
    residual. The search ends when that is below ``tolerance`` times the smallest rating. Only sums
    over all businesses reach the driver.
    """
    spark = reviews.sparkSession
    mean = reviews.agg(F.avg("stars")).first()[0] or 0.0
    cells = reviews.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("stars") - mean).alias("excess"))
    users = cells.groupBy("user_id").agg(F.sum("n").alias("n_user"),
                                         (F.sum("excess") / (F.sum("n") + 1)).alias("lenient"))
    cells = materialize(cells.join(users, "user_id"), run_path(spark, "tables", "review-cells"))
    start = cells.groupBy("business_id").agg(
        F.sum("n").alias("n_reviews"), F.sum(F.col("excess") - F.col("n") * F.col("lenient")).alias("left"))
    by_user = kept(cells.select("user_id", "business_id", "n"), "user_id")
    weight = F.col("n_reviews") + 1
    state = materialize(start.select("business_id", "n_reviews", F.lit(0.0).alias("merit"), "left",
                                     (F.col("left") / weight).alias("value")), run_path(spark, "tables", "merits"))

    def sums(rows: DataFrame):
        return rows.agg(F.sum(F.col("left") ** 2 / weight), F.sqrt(F.sum(F.col("left") ** 2)),
                        F.min(F.abs(F.col("merit") + mean))).first()

    strength, length, smallest = sums(state)
    floor = 1e-12 * (length or 0.0)  # what rounding leaves where a rating is zero
    while length and length > max(floor, smallest * tolerance / (1 + tolerance)):
        stepped = materialize(
            state.join(_through_reviewers(cells, by_user, state), "business_id").withColumn(
                "pull", weight * F.col("value") - F.col("back")).drop("back"), run_path(spark, "tables", "merits"))
        step = strength / stepped.agg(F.sum(F.col("value") * F.col("pull"))).first()[0]
        moved = stepped.withColumn("merit", F.col("merit") + step * F.col("value")).withColumn(
            "left", F.col("left") - step * F.col("pull"))
        before, (strength, length, smallest) = strength, sums(moved)
        state = moved.withColumn("value", F.col("left") / weight + strength / before * F.col("value")).drop("pull")
    by_user.unpersist()
    return state.select("business_id", "n_reviews", (F.col("merit") + mean).alias("fair_stars"))
