"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import written


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); a component is its lowest node.

    Alternates two steps until nothing changes: every node hands the lowest node it knows to its
    larger neighbours, then to its smaller ones. The number of edges never grows and long chains
    halve, so a few rounds do, and no task gathers a component.
    """
    edges = written(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        up = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"),
                                                          F.col("low").alias("b"))
        up = written(up.where("a <> b").distinct(), "edges")
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(down.unionByName(lowest.select("a", F.col("low").alias("b")))
                        .where("a <> b").distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
