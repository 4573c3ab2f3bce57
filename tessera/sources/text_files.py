"""Readers for plain-text line formats, each giving the raw table layout the cleaners take.

* adjacency lines ``user<TAB>f1,f2,...``;
* headerless, unquoted comma-separated profile lines (fields by position);
* ``::``-separated business, review and rating lines, kept only with exactly the expected
  number of fields once trailing empty fields are dropped;
* pixel CSV files with a header, an optional label column, then one column per pixel.

Malformed lines go to a rejects DataFrame; no bad line fails a job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import stripped, whole_number
from tessera.operators import Checked
from tessera.operators.ordering import with_position
from tessera.sources.schemas import PROFILE_FIELDS

# Field separator of the business, review and rating lines.
FIELD_SEPARATOR = "::"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


def read_adjacency(spark: SparkSession, path: str) -> Checked:
    """``user_id, friends`` (friends as raw comma-separated text) from adjacency lines."""
    lines = _lines(spark, path)
    parts = F.split(F.col("value"), "\t", 2)
    parsed = lines.select("value", whole_number(stripped(parts[0])).alias("user_id"),
                          F.when(F.size(parts) == 2, parts[1]).alias("friends"))
    ok = F.col("user_id").isNotNull() & F.col("friends").isNotNull()
    return Checked(parsed.where(ok).select("user_id", "friends"),
                   parsed.where(~ok).select("value"))


def line_fields(line: Column, separator: str, drop_empty_ends: bool = True) -> Column:
    """The fields of a line between literal separators, without empty ones at its end."""
    if not drop_empty_ends:
        return F.split(line, re.escape(separator), -1)
    ends = f"({re.escape(separator)})+$"
    return F.when(F.regexp_replace(line, ends, "") == "", F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(line, ends, ""), re.escape(separator), -1))


def keep_well_formed(lines: DataFrame, separator: str, n_fields: int) -> Checked:
    """Split lines at a literal separator; keep those with exactly ``n_fields`` fields.

    Trailing empty fields are dropped before counting, so ``a::b::`` has two fields.
    ``valid`` carries the fields as an array column ``f``.
    """
    parsed = lines.select("value", line_fields(F.col("value"), separator).alias("f"))
    ok = F.size("f") == n_fields
    return Checked(parsed.where(ok), parsed.where(~ok).select("value"))


def _field(i: int) -> Column:
    return F.col("f")[i]


def read_businesses(spark: SparkSession, path: str) -> Checked:
    checked = keep_well_formed(_lines(spark, path), FIELD_SEPARATOR, 3)
    return Checked(checked.valid.select(_field(0).alias("business_id"),
                                        _field(1).alias("full_address"),
                                        _field(2).alias("categories")), checked.rejects)


def read_reviews(spark: SparkSession, path: str) -> Checked:
    """Review lines; stars stay text here and are parsed by ``clean_reviews``."""
    checked = keep_well_formed(_lines(spark, path), FIELD_SEPARATOR, 4)
    return Checked(checked.valid.select(_field(0).alias("review_id"), _field(1).alias("user_id"),
                                        _field(2).alias("business_id"), _field(3).alias("stars")),
                   checked.rejects)


def read_ratings(spark: SparkSession, path: str) -> Checked:
    """Rating lines ``user::item::rating::time``; the time must be present but is not kept."""
    checked = keep_well_formed(_lines(spark, path), FIELD_SEPARATOR, 4)
    typed = checked.valid.select(
        "value", stripped(_field(0)).try_cast("int").alias("user_id"),
        stripped(_field(1)).try_cast("int").alias("item_id"),
        stripped(_field(2)).try_cast("double").alias("rating"))
    ok = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull()
    return Checked(typed.where(ok).select("user_id", "item_id", "rating"),
                   checked.rejects.unionByName(typed.where(~ok).select("value")))


def read_user_profiles(spark: SparkSession, path: str) -> Checked:
    """Headerless profile lines: a whole-number id, then the nine text fields, by position."""
    fields = line_fields(F.col("value"), ",", drop_empty_ends=False)
    parsed = _lines(spark, path).select("value", fields.alias("f")).withColumn(
        "user_id", whole_number(stripped(_field(0))))
    ok = F.col("user_id").isNotNull() & (F.size("f") == 1 + len(PROFILE_FIELDS))
    return Checked(parsed.where(ok).select("user_id", *[_field(i + 1).alias(c)
                                                        for i, c in enumerate(PROFILE_FIELDS)]),
                   parsed.where(~ok).select("value"))


def read_pixel_csv(spark: SparkSession, path: str, n_pixels: int = 784,
                   labeled: bool = True) -> DataFrame:
    """Pixel CSV files as ``image_id``, ``label`` (when labelled) and ``pixels ARRAY<FLOAT>``.

    The files carry no id, so ``image_id`` numbers the lines 1..n in file order (file path,
    then split start, then line within the split). Save the result once so that ids stay
    fixed for later jobs.
    """
    cols = (["label"] if labeled else []) + [f"pixel{i}" for i in range(n_pixels)]
    schema = T.StructType([T.StructField(c, T.IntegerType() if c == "label" else T.FloatType())
                           for c in cols])
    df = spark.read.schema(schema).option("header", True).csv(path)
    pixels = F.array(*[F.col(f"pixel{i}") for i in range(n_pixels)]).alias("pixels")
    keep = ([F.col("label")] if labeled else []) + [pixels]
    located = df.select(*keep, F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_line"))
    numbered = with_position(located, [F.col("_file"), F.col("_block"), F.col("_line")],
                             "image_id")
    return numbered.select("image_id", *[c for c in (["label"] if labeled else [])], "pixels")
