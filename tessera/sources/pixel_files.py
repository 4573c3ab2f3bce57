"""Images from comma-separated files with a header, numbered by their place in the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import stripped, whole_number
from tessera.sources.tables import KEPT, OUTCOME

REJECTED = "rejected"


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``value, image_no``: all lines but each file's first, numbered from 1 in file order.

    A line's place is its place in its split plus the lines of all splits before. Only the sizes of
    splits are sorted, so the text itself is never shuffled.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"))
    splits = lines.groupBy("file", "start").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n"))
    order = Window.orderBy("file", "start")  # a row per split
    before = F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    headers = F.sum((F.col("start") == 0).cast("long")).over(order)
    placed = splits.select("file", "start", "first", (before - headers + 1).alias("before"))
    return lines.join(F.broadcast(placed), ["file", "start"]).where(
        (F.col("start") > 0) | (F.col("line") > F.col("first"))).select(
        "value", (F.col("before") + F.col("line") - F.col("first")).alias("image_no"))


def routed_images(lines: DataFrame, labeled: bool, n_pixels: int) -> DataFrame:
    """``image_no, label, pixels, line, outcome``; ``line`` is the text of rejected lines only.

    A line is kept with exactly ``n_pixels`` numbers from 0 to 255, after a whole number if ``labeled``.
    """
    f = F.col("f")
    pixels = F.transform(F.slice(f, 2, n_pixels) if labeled else f, lambda p: p.try_cast("float"))
    label = whole_number(stripped(f[0])).try_cast("int") if labeled else F.lit(None).cast("int")
    read = lines.withColumn("f", F.split("value", ",", -1)).select(
        "image_no", "value", F.size(f).alias("n"), label.alias("label"), pixels.alias("pixels"))
    good = ((F.col("n") == n_pixels + int(labeled)) & F.forall("pixels", lambda p: F.coalesce(
        p.between(0, 255), F.lit(False))))
    if labeled:
        good &= F.col("label").isNotNull()
    return read.select("image_no", F.when(good, F.col("label")).alias("label"),
                       F.when(good, F.col("pixels")).alias("pixels"), F.when(~good, F.col("value")).alias("line"),
                       F.when(good, F.lit(KEPT)).otherwise(F.lit(REJECTED)).alias(OUTCOME))
