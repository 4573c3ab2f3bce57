"""Stream sinks that survive restarts.

Appended rows go to Spark's file sink, whose commit log makes each micro-batch land exactly
once. Running aggregates keep their state in the checkpoint and write each epoch's complete
result to a new folder; an epoch that is replayed after a failure writes another one, so a
half-written folder does no harm. The newest attempt of the newest epoch is the current answer.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_available(stream: DataFrame, table: str, checkpoint: str):
    """Start appending everything available now to a Parquet table; returns the query."""
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("path", table).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def aggregate_available(aggregated: DataFrame, folder: str, checkpoint: str):
    """Start a complete-mode aggregate over everything available now; returns the query."""

    return _written_epochs(aggregated, "complete", folder, checkpoint)


def update_available(aggregated: DataFrame, folder: str, checkpoint: str):
    """As above, but each epoch writes only the groups that it changed."""
    return _written_epochs(aggregated, "update", folder, checkpoint)


def _written_epochs(aggregated: DataFrame, mode: str, folder: str, checkpoint: str):

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        batch.write.parquet(f"{folder}/epoch={epoch}/attempt={time.time_ns()}")

    return (aggregated.writeStream.outputMode(mode).foreachBatch(write_epoch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def wait_all(*queries) -> None:
    for query in queries:
        query.awaitTermination()


def _epochs(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of all epochs with ``epoch`` and ``attempt`` (none before the first epoch)."""
    schema = f"{schema}, epoch BIGINT, attempt BIGINT"
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def all_updates(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows that any epoch wrote, those of repeated attempts included."""
    return _epochs(spark, folder, schema).drop("epoch", "attempt")


def latest_epoch(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The complete result written by the newest epoch (empty before the first one)."""
    epochs = _epochs(spark, folder, schema)
    newest = epochs.agg(F.max(F.struct("epoch", "attempt"))).first()[0]
    if newest is None:
        return epochs.drop("epoch", "attempt")
    return epochs.where((F.col("epoch") == newest[0]) & (F.col("attempt") == newest[1])).drop(
        "epoch", "attempt")
