"""Text exports become data folders, and saved pages, networks and late messages are handled."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import images
from tessera.sources.schemas import MESSAGES
from tessera.streaming import messages as streams

# Made-up lines, some of them deliberately broken.
EXPORTS = {
    "friend_lists": ["1\t2,3", "2\t1, ,3", "3\tx", "4\t", "5\t99999999999999999999"],
    "profiles": ["1,Ada,Lee,1 Elm St,Troy,NY,12180,US,ada1,1/2/1990", "2,Bo,,,,,,,,", "3,Cy", 'x,"a",b,,,,,,,'],
    "businesses": ["b1::1 Elm St, Troy, NY::Bars", "b2::::Cafes", "b3::addr::", "b4::a::b::c", ""],
    "reviews": ["r1::u::b1::4.0", "r2::u::b1:: 3 ", "r3::u::b1::many", "r4::u::b1::", "r5::u::b1::5::::"],
    "ratings": ["1::2::4.5::2019-01-02 03:04:05.000006", "1::3::4::978300760", "1::4::NaN::1", "1::5::::1",
                "1::6::3::", "1::7::Infinity::1"],
}


def weights(spark, **changed):
    """A made-up network of zeros."""
    shapes = images.CNN_SHAPES | changed
    return spark.createDataFrame([(name, list(s), [0.0] * int(np.prod(s))) for name, s in shapes.items() if s],
                                 "name STRING, shape ARRAY<INT>, values ARRAY<FLOAT>")


def test_supplied_weights_are_checked(spark):
    assert {n: w.shape for n, w in images.network_weights(weights(spark)).items()} == images.CNN_SHAPES
    for name, shape in (("fc2.bias", None), ("fc2.bias", (83,)), ("fc1.weight", (1568, 120))):
        with pytest.raises(ValueError, match=name):
            images.network_weights(weights(spark, **{name: shape}))
    with pytest.raises(ValueError, match="once"):
        images.network_weights(weights(spark).union(weights(spark)))


def message(value: str, offset: int, time: str):
    return (None, value.encode(), "news", 0, offset, time, 0)


def test_late_copies_move_their_article(spark, tmp_path):
    schema = ", ".join(f"{f.name} {'STRING' if f.name == 'timestamp' else f.dataType.simpleString()}"
                       for f in MESSAGES)
    batches = [[message("Sport||a", 1, "2019-05-02 00:00:00"), message("Sport||b", 2, "2019-05-02 23:59:59")],
               [message("Sport||a", 3, "2019-05-01 23:59:59"), message("sport||a", 4, "2019-05-01 10:00:00")],
               [message("Sport||a", 5, "2019-05-09 00:00:00"), message("no section", 6, "2019-05-01 00:00:00")]]
    expected = [{("2019-05-02", "Sport", 2)},
                {("2019-05-01", "Sport", 1), ("2019-05-02", "Sport", 1), ("2019-05-01", "sport", 1)}]
    for batch, rows in zip(batches, [*expected, expected[-1]], strict=True):
        (spark.createDataFrame(batch, schema).withColumn("timestamp", F.col("timestamp").cast("timestamp"))
         .write.mode("append").parquet(str(tmp_path / "topic")))
        for _ in range(2):  # a restart without new messages changes nothing
            counts = streams.daily_section_articles(spark, str(tmp_path), str(tmp_path / "topic"))
            assert {(str(r.day), r.category, r.n) for r in counts.collect()} == rows
