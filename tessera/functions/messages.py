"""Encoding and decoding of labelled messages ``section||text``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the section label and the article text in a message value.
DELIMITER = "||"


def encode_message(category: Column, text: Column) -> Column:
    """UTF-8 bytes of ``category || text``."""
    return F.encode(F.concat(category, F.lit(DELIMITER), text), "UTF-8")


def decoded_value(value: Column) -> Column:
    """The message value as text, or null when it is null or not valid UTF-8."""
    as_text = value.cast("string")
    return F.when(F.is_valid_utf8(as_text), as_text)


def delimiter_position(text: Column) -> Column:
    return F.instr(text, DELIMITER)


def category_part(text: Column) -> Column:
    """Everything before the first delimiter, exactly as written."""
    return F.substring_index(text, DELIMITER, 1)


def text_part(text: Column) -> Column:
    """Everything after the first delimiter, later delimiters included."""
    return F.substr(text, delimiter_position(text) + F.lit(len(DELIMITER)))
