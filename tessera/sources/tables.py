"""Read the raw Parquet tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.schemas import TABLES


#: Imported tables are divided by what became of each line; this value marks the lines kept.
OUTCOME, KEPT = "outcome", "kept"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table, read with its explicit schema (columns are pruned by the scan).

    Of a table imported from text, the folder with the lines that were kept is read.
    """
    table = spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    if OUTCOME in table.columns:
        table = table.where(F.col(OUTCOME) == KEPT).drop(OUTCOME)
    return table
