"""Column expressions and table access shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import table_path
from tessera.workspace import materialize, run_path

#: Inside a regular-expression class: blank, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = r"\x20\x09-\x0D"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the session's shared folder and continue from the written rows.

    This cuts the lineage: when an executor is lost, later steps read files again instead of
    recomputing everything before them.
    """
    return materialize(df, run_path(df.sparkSession, "corpus", name))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_hash(column: Column, seed: int) -> Column:
    """A 64-bit hash; two seeds together identify a text beyond practical doubt."""
    return F.xxhash64(F.lit(seed), column)


def tidied(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A task function that hands its freed memory back to the system when it ends.

    Python workers outlive their tasks. What their allocators keep would count against the executor
    through all later stages, next to the JVM.
    """

    def task(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # GNU systems have it
            trim(0)

    return task
