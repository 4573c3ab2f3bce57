"""Streaming jobs over the message topic of a data folder.

Each job reads the topic from the earliest offset, processes what is available and stops; the
checkpoint remembers the consumed position, so a later run picks up only new messages and a
restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import metrics, text
from tessera.plans.text_jobs import load_models, saved_version
from tessera.sources import messages as message_source
from tessera.streaming.topics import aggregate_available, all_updates, append_available, \
    latest_epoch, update_available, wait_all
from tessera.workspace import stable_path

# A pattern for messages.parquet: file streams take a single file only when it matches one, and the
# same pattern matches a folder of part files.
MESSAGES_TABLE = "messages.parque[t]"

# Columns of the labelled-text table and of the prediction table.
LABELLED_TEXT = "topic STRING, partition INT, offset BIGINT, category STRING, text STRING"
PREDICTIONS = "topic STRING, partition INT, offset BIGINT, category STRING, predicted STRING"


def raw_message_stream(spark: SparkSession, data_dir: str, topic_dir: str | None = None) -> DataFrame:
    if topic_dir is None:
        return message_source.stream_messages(spark, f"{data_dir.rstrip('/')}/{MESSAGES_TABLE}")
    return message_source.stream_messages(spark, topic_dir)


def message_stream(spark: SparkSession, data_dir: str, topic_dir: str | None = None):
    """Decoded message stream (valid rows and quarantined ones).

    The topic is the ``messages`` table of ``data_dir``, or every Parquet file of
    ``topic_dir`` when given, so that files added to that folder later arrive as new messages.
    """
    return message_source.decode_messages(raw_message_stream(spark, data_dir, topic_dir))


def drain_message_stream(spark: SparkSession, data_dir: str,
                         topic_dir: str | None = None) -> DataFrame:
    """Append every decoded message to the labelled-text table and return the table.

    A later run, or a run after a failure, resumes from the checkpoint and appends only
    messages that were not yet written.
    """
    base = stable_path(spark, "streams", "labelled_text", data_dir, topic_dir)
    checked = message_stream(spark, data_dir, topic_dir)
    wait_all(append_available(checked.valid, f"{base}/table", f"{base}/checkpoint/table"),
             append_available(checked.rejects, f"{base}/rejects", f"{base}/checkpoint/rejects"))
    return spark.read.schema(LABELLED_TEXT).parquet(f"{base}/table")


def prediction_stream(spark: SparkSession, data_dir: str, version: str) -> DataFrame:
    """Messages as they arrive, with the section predicted by a saved version of the text classifier."""
    features, classifier = load_models(version, "logistic")
    scored = classifier.transform(features.transform(message_stream(spark, data_dir).valid))
    named = text.predicted_sections(scored, text.section_names(features))
    return named.select(*text.DOC_KEY, "category", "predicted")


def classify_article_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with the section that the newest saved classifier predicts, appended as they arrive.

    A new version of the models starts over with a table of its own.
    """
    version = saved_version(spark, data_dir, "logistic")
    base = stable_path(spark, "streams", "predictions", data_dir, version)
    wait_all(append_available(prediction_stream(spark, data_dir, version), f"{base}/table",
                              f"{base}/checkpoint"))
    return spark.read.schema(PREDICTIONS).parquet(f"{base}/table")


def stream_classifier_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running confusion counts of the prediction stream, turned into n, f1 and accuracy."""
    version = saved_version(spark, data_dir, "logistic")
    base = stable_path(spark, "streams", "quality", data_dir, version)
    counts = metrics.confusion_counts(prediction_stream(spark, data_dir, version), "category", "predicted")
    wait_all(aggregate_available(counts, f"{base}/counts", f"{base}/checkpoint"))
    latest = latest_epoch(spark, f"{base}/counts", "label STRING, prediction STRING, n BIGINT")
    return metrics.scores_from_counts(latest)


def message_section_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = stable_path(spark, "streams", "section_counts", data_dir)
    counts = message_stream(spark, data_dir).valid.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"))
    wait_all(aggregate_available(counts, f"{base}/counts", f"{base}/checkpoint"))
    return latest_epoch(spark, f"{base}/counts", "category STRING, n BIGINT")


def daily_section_articles(spark: SparkSession, data_dir: str, topic_dir: str | None = None) -> DataFrame:
    """``day, category, n``: distinct articles per section and UTC day of their earliest copy.

    The stream's state holds the earliest time of each article by the digest of its message. Whenever
    it changes, the article is written again, and the earliest row of each counts. A copy that
    arrives later with an earlier time thus moves its article, and rows that a restart repeats
    change nothing.
    """
    base = stable_path(spark, "streams", "daily_articles", data_dir, topic_dir)
    seen = message_source.first_seen(raw_message_stream(spark, data_dir, topic_dir))
    wait_all(update_available(seen, f"{base}/updates", f"{base}/checkpoint"))
    updates = all_updates(spark, f"{base}/updates", "digest STRING, category STRING, first_at TIMESTAMP")
    articles = updates.groupBy("digest", "category").agg(F.min("first_at").alias("first_at"))
    # Days since 1970 do not depend on the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("first_at") / 86_400_000_000).cast("int"))
    return articles.groupBy(day.alias("day"), "category").agg(F.count(F.lit(1)).alias("n"))
