"""String expressions: trimming, literal substring tests, keys and address lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stripped(col: Column) -> Column:
    """Text without white space at its ends: blanks, tabs, line breaks and form feeds."""
    return F.btrim(col, F.lit(" \t\n\x0b\f\r"))


def blank_to_null(col: Column) -> Column:
    """Trim surrounding white space; an empty result becomes null."""
    trimmed = stripped(col)
    return F.when(trimmed == "", F.lit(None)).otherwise(trimmed)


def contains_literal(col: Column, text: str) -> Column:
    """Case-sensitive literal substring test; pattern characters have no meaning.

    Planned as ``Contains``, which the Parquet scan receives as a pushed filter.
    """
    return col.contains(text)


def pair_key(a: Column, b: Column, sep: str = "_") -> Column:
    """Report key ``a_b`` of two ids in decimal."""
    return F.concat_ws(sep, a.cast("string"), b.cast("string"))


def postal_address(address: Column, city: Column, state: Column) -> Column:
    """Street, city and state joined by commas; a null part is written as empty text."""
    return F.concat_ws(",", F.coalesce(address, F.lit("")), F.coalesce(city, F.lit("")),
                       F.coalesce(state, F.lit("")))


def whole_number(col: Column) -> Column:
    """A base-10 whole number that fits 64 bits as BIGINT, else null."""
    return F.when(col.rlike(r"^[+-]?[0-9]+$"), col.try_cast("bigint"))


def decimal_number(col: Column) -> Column:
    """A finite decimal number such as ``4``, ``4.0`` or ``-1.0`` as DOUBLE, else null.

    White space around the text is ignored; exponents, ``NaN`` and ``Infinity`` are not numbers here.
    """
    trimmed = stripped(col)
    return F.when(trimmed.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"), trimmed.try_cast("double"))
