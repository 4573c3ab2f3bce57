"""Message topics: batch and stream reads, decoding, and publishing.

A topic is either a Kafka topic (``source_format='kafka'`` with the usual ``subscribe`` and
``kafka.bootstrap.servers`` options) or a folder of Parquet files with the same columns as
Kafka records (``key, value, topic, partition, offset, timestamp, timestampType``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.messages import category_part, decoded_value, delimiter_position, \
    encode_message, text_part
from tessera.operators import Checked
from tessera.sources.schemas import MESSAGES

KEY_COLUMNS = ["topic", "partition", "offset"]

# Key sent with every published message.
MESSAGE_KEY = "foo"


def read_messages(spark: SparkSession, path: str, source_format: str = "parquet",
                  options: dict[str, str] | None = None) -> DataFrame:
    """All messages of a topic as a batch, from the earliest offset."""
    if source_format == "kafka":
        reader = spark.read.format("kafka").option("startingOffsets", "earliest")
        return reader.options(**(options or {})).load()
    return spark.read.schema(MESSAGES).options(**(options or {})).parquet(path)


def stream_messages(spark: SparkSession, path: str, source_format: str = "parquet",
                    options: dict[str, str] | None = None) -> DataFrame:
    """The same topic as an unbounded stream, starting at the earliest offset."""
    if source_format == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        return reader.options(**(options or {})).load()
    return spark.readStream.schema(MESSAGES).options(**(options or {})).parquet(path)


def _decoded(messages: DataFrame, *more: str) -> DataFrame:
    text = decoded_value(F.col("value"))
    return messages.select(*KEY_COLUMNS, "value", *more, text.alias("_text")).withColumn(
        "_ok", F.coalesce(delimiter_position(F.col("_text")) > 0, F.lit(False)))


def decode_messages(messages: DataFrame) -> Checked:
    """``topic, partition, offset, category, text`` of messages ``category||text``.

    Values that are null, not valid UTF-8 or lack the delimiter are quarantined. The split
    is at the first delimiter; the category is kept exactly as written.
    """
    decoded = _decoded(messages)
    valid = decoded.where("_ok").select(
        *KEY_COLUMNS, category_part(F.col("_text")).alias("category"),
        text_part(F.col("_text")).alias("text"))
    rejects = decoded.where(~F.col("_ok")).select(*KEY_COLUMNS, "value")
    return Checked(valid, rejects)


def first_seen(messages: DataFrame) -> DataFrame:
    """``digest, category, first_at``: the earliest time of each distinct accepted value.

    Values that are equal byte for byte are copies of one article and share a digest.
    """
    accepted = _decoded(messages, "timestamp").where("_ok")
    return accepted.groupBy(F.sha2("value", 256).alias("digest"),
                            category_part(F.col("_text")).alias("category")).agg(
        F.min("timestamp").alias("first_at"))


def article_messages(articles: DataFrame) -> DataFrame:
    """One message per article: ``article_id, key, value``."""
    return articles.select("article_id", F.encode(F.lit(MESSAGE_KEY), "UTF-8").alias("key"),
                           encode_message(F.col("category"), F.col("text")).alias("value"))


def publish_messages(messages: DataFrame, path: str, sink_format: str = "parquet",
                     options: dict[str, str] | None = None) -> None:
    """Write messages to a Kafka topic (``topic`` option) or append them to a message folder."""
    if sink_format == "kafka":
        messages.select("key", "value").write.format("kafka").options(**(options or {})).save()
        return
    messages.write.mode("append").options(**(options or {})).parquet(path)
