"""Text exports of the raw tables: every line goes to its table or, with its text, to the rejects.

Lines are read and parsed once. The result is one Parquet table per source, divided by outcome, so the
lines kept are a raw table that all jobs can read and the rejected ones lie beside them.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import decimal_number, stripped, whole_number
from tessera.sources.schemas import PROFILE_FIELDS, TABLES
from tessera.sources.tables import KEPT, OUTCOME, table_path
from tessera.sources.text_files import FIELD_SEPARATOR, line_fields

BAD_FIELDS, BAD_VALUES = "bad_fields", "bad_values"


class LineFormat(NamedTuple):
    """How the lines of one table are split, and which values make a line unusable.

    ``good`` and ``values`` take the array of fields; ``values`` are the table's columns in order.
    """

    fields: Callable[[Column], Column]
    n_fields: int
    values: Callable[[Column], list[Column]]
    good: Callable[[Column], Column]


def _separated(n: int, values, good, separator: str = FIELD_SEPARATOR, drop_empty_ends: bool = True):
    return LineFormat(lambda line: line_fields(line, separator, drop_empty_ends), n, values, good)


def _finite(text: Column) -> Column:
    number = stripped(text).try_cast("double")
    return number.isNotNull() & ~F.isnan(number) & (F.abs(number) != float("inf"))


def _time(text: Column) -> Column:
    """A point in time, written out or as seconds since 1970."""
    return F.coalesce(F.timestamp_seconds(whole_number(stripped(text))), stripped(text).try_cast("timestamp"))


def _friend_ids(text: Column) -> Column:
    return F.filter(F.transform(F.split(text, ","), stripped), lambda t: t != "")


def _text(f: Column, *places: int) -> list[Column]:
    return [f[i] for i in places]


FORMATS = {
    "friend_lists": LineFormat(
        lambda line: F.split(line, "\t", 2), 2,
        lambda f: [whole_number(stripped(f[0])), f[1]],
        lambda f: whole_number(stripped(f[0])).isNotNull() & F.forall(
            _friend_ids(f[1]), lambda t: whole_number(t).isNotNull())),
    "profiles": _separated(
        1 + len(PROFILE_FIELDS), lambda f: [whole_number(stripped(f[0])), *_text(f, *range(1, 10))],
        lambda f: whole_number(stripped(f[0])).isNotNull(), ",", drop_empty_ends=False),
    "businesses": _separated(3, lambda f: _text(f, 0, 1, 2), lambda f: F.lit(True)),
    "reviews": _separated(4, lambda f: _text(f, 0, 1, 2, 3), lambda f: decimal_number(f[3]).isNotNull()),
    "ratings": _separated(
        4, lambda f: [stripped(f[0]).try_cast("int"), stripped(f[1]).try_cast("int"),
                      stripped(f[2]).try_cast("double"), _time(f[3])],
        lambda f: (stripped(f[0]).try_cast("int").isNotNull() & stripped(f[1]).try_cast("int").isNotNull()
                   & _finite(f[2]))),
}


def routed_lines(lines: DataFrame, name: str) -> DataFrame:
    """The columns of table ``name``, ``line`` (text of rejected lines only) and ``outcome``."""
    form = FORMATS[name]
    split = lines.select("value", form.fields(F.col("value")).alias("f"))
    f = F.col("f")
    outcome = (F.when(F.size(f) != form.n_fields, F.lit(BAD_FIELDS))
               .when(F.coalesce(form.good(f), F.lit(False)), F.lit(KEPT)).otherwise(F.lit(BAD_VALUES)))
    routed = split.withColumn(OUTCOME, outcome)
    kept = F.col(OUTCOME) == KEPT
    columns = [F.when(kept, value.cast(field.dataType)).alias(field.name)
               for field, value in zip(TABLES[name], form.values(f), strict=True)]
    return routed.select(*columns, F.when(~kept, F.col("value")).alias("line"), OUTCOME)


def import_lines(spark: SparkSession, exports: str, data_dir: str, name: str) -> DataFrame:
    """Import the text of table ``name`` from ``exports/name``; returns all lines with their outcome."""
    path = table_path(data_dir, name)
    lines = spark.read.text(f"{exports.rstrip('/')}/{name}")
    routed_lines(lines, name).write.partitionBy(OUTCOME).mode("errorifexists").parquet(path)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES[name])
    return spark.read.schema(f"{schema}, line string, {OUTCOME} string").parquet(path)
