"""Run DuckDB SQL over a data folder's raw tables and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
import numpy as np


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (np.floating,)):
        return normalize(float(value))
    if isinstance(value, (np.integer,)):
        return int(value)
    return value


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, [tuple(normalize(v) for v in row) for row in result.fetchall()]


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.select(*columns).collect()]


def assert_same_rows(expected: list[tuple], actual: list[tuple]) -> None:
    """Equal as multisets of rows."""
    exp, act = Counter(map(repr, expected)), Counter(map(repr, actual))
    missing = list((exp - act).elements())[:5]
    extra = list((act - exp).elements())[:5]
    assert not missing and not extra, (
        f"{len(expected)} expected vs {len(actual)} rows; missing {missing}; extra {extra}")
