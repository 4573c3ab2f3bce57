"""Text classifiers are trained on dealt term counts; the texts themselves stay where they are."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.operators.ordering import WIDE_ROW_PARTS, training_parts
from tessera.plans import text_jobs


class Dealt(Exception):
    """Ends the job once its training rows are known."""


def test_only_term_counts_are_dealt(spark, tmp_path, monkeypatch):
    # Made-up messages.
    rows = [(b"foo", f"{s}||Word{i % 3} of {s} today".encode(), "news", 0, i, dt.datetime(2019, 1, 1), 0)
            for i, s in enumerate(["Sport", "Music"] * 20)]
    spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                                "timestamp TIMESTAMP, timestampType INT").write.parquet(f"{tmp_path}/messages.parquet")

    def seen(df, *key):
        raise Dealt(df.columns)

    monkeypatch.setattr(text_jobs, "dealt", seen)
    with pytest.raises(Dealt) as dealt:
        text_jobs.fit_models(spark, str(tmp_path), "logistic")
    assert dealt.value.args[0] == ["topic", "partition", "offset", "features", "label"]


def test_few_parts_send_sums():
    assert training_parts(16_000) == training_parts(10 ** 6) == 12
    assert training_parts(10 ** 6, WIDE_ROW_PARTS) == 32
