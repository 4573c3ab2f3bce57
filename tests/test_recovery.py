"""Results that must not depend on file layout, on earlier crashes or on range sampling."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.functions.text import stripped
from tessera.operators.ordering import with_position
from tessera.plans import text_jobs
from tessera.sources.tables import read_table
from tessera.streaming import messages as message_streams
from tessera.streaming.topics import latest_epoch
from tessera.workspace import latest_models, run_path, save_models, stable_path


def test_streams_read_a_topic_written_by_spark(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "messages")
    raw.repartition(3).write.parquet(str(tmp_path / "messages.parquet"))
    expected = text_jobs.decode_messages(spark, sf0001).count()
    assert expected > 0
    for folder in (sf0001, str(tmp_path)):
        assert message_streams.drain_message_stream(spark, folder).count() == expected
        counts = message_streams.message_section_counts(spark, folder)
        assert counts.agg(F.sum("n")).first()[0] == expected


def test_half_written_epochs_are_passed_over(spark, tmp_path):
    folder = str(tmp_path / "counts")
    assert latest_epoch(spark, folder, "n BIGINT").count() == 0
    spark.range(3).toDF("n").write.parquet(f"{folder}/epoch=4/attempt=10")
    spark.range(5).toDF("n").write.parquet(f"{folder}/epoch=4/attempt=11")
    os.makedirs(f"{folder}/epoch=5/attempt=12/_temporary")
    assert latest_epoch(spark, folder, "n BIGINT").count() == 5


def test_half_saved_models_are_never_loaded(spark):
    class Broken:
        def write(self):
            raise OSError("made up for the test")

    base = stable_path(spark, "models", "tests", run_path(spark, "tests", "models"))
    try:
        save_models(spark, base, model=Broken())
    except OSError:
        pass
    assert latest_models(spark, base) is None
    first, second = save_models(spark, base), save_models(spark, base)
    assert first != second and latest_models(spark, base) == second


def test_positions_are_unique_beside_other_columns(spark, tmp_path):
    n = 400_000
    rows = spark.range(n).select(F.xxhash64("id").alias("key"), F.md5(F.col("id").cast("string")
                                                                    ).alias("other"))
    with_position(rows, [F.col("key")]).write.parquet(str(tmp_path / "numbered"))
    found = spark.read.parquet(str(tmp_path / "numbered"))
    assert found.agg(F.countDistinct("position"), F.min("position"), F.max("position")).first()[
        :] == (n, 1, n)


def test_all_white_space_is_trimmed(spark):
    row = spark.range(1).select(stripped(F.lit("\t 3 4\r\n"))).first()
    assert row[0] == "3 4"
