"""Global top-k and global positions without funnelling a table through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.workspace import materialize, run_path

# monotonically_increasing_id keeps the partition index above this many low bits.
_ROW_BITS = 33
#: Training rows in a part of a small table, and the number of parts of a large one. In each pass every
#: part sends sums as large as the model, so more parts would only move more data.
PART_ROWS, MOST_PARTS = 256, 12
#: The number of parts for learners that hold every row at full width, which needs smaller parts.
WIDE_ROW_PARTS = 32


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must be a total order), numbered 1..k.

    Planned as a bounded per-task top-k (TakeOrderedAndProject); only k rows meet in the
    last step, so numbering them there is cheap.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number every row 1..n in ``order`` (a total order) with no single-partition window.

    Rows are range-partitioned and sorted on the order key; each row's id then carries its
    partition index and its place inside the partition. These rows are written once, for a second
    pass could draw other range bounds. A table with one row per partition turns the partition
    sizes into offsets, which are joined back by broadcast.
    """
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spark = df.sparkSession
    ranged = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
              .withColumn("_row", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_row", _ROW_BITS)))
    ranged = materialize(ranged, run_path(spark, "tables", "positions"))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    local = F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + local + 1)
            .drop("_row", "_part", "_offset"))


def training_parts(n_rows: int, most: int = MOST_PARTS) -> int:
    return max(1, min(n_rows // PART_ROWS, most))


def dealt(df: DataFrame, *key: str, most: int = MOST_PARTS) -> DataFrame:
    """Deal training rows by ``key`` into at most ``most`` sorted parts, whose number follows from that of the rows.

    Learners sample and sum part by part. With parts that depend on the rows alone, a seed gives
    the same model on any number of cores.
    """
    parts = training_parts(df.count(), most)
    return df.repartition(parts, *key).sortWithinPartitions(*key)
