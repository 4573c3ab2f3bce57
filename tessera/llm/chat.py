"""Render logged conversations for chat training, without the snapshots that led up to them.

Chat logs often hold a conversation once per reply, each time with all turns so far. Hashes over
the turns up to each point identify such snapshots: a conversation whose full hash is a prefix
hash of a longer one says nothing new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.columns import written

#: Turns that are hashed, sorted and rendered together; longer conversations give several parts.
PART_TURNS = 512
_PREFIX = ["length", "hash1", "hash2"]
#: A turn mark inside a role or text, already escaped ones included.
_MARK = r"<(\\*\|im_(?:start|end)\|>)"


def numbered_turns(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Turns with their ``place`` in the conversation and the rolling hashes up to there.

    Places come from the turn number, then role and text. A conversation is cut into parts by turn
    number; places and hashes run inside a part and continue from the totals of the parts before,
    so no task has to order a whole conversation of any length. Hashes combine by exclusive or,
    over turns hashed with their place.
    """
    part = F.floor(F.coalesce(F.col("turn"), F.lit(0)) / part_turns).cast("long")
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), part.alias("part"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    sizes = rows.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    inside = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    placed = (rows.withColumn("own", F.row_number().over(inside))
              .join(sizes, ["conv_id", "part"])
              .withColumn("length", F.col("own") + F.col("start")).drop("own", "start"))
    placed = written(placed.select("*", *[
        F.xxhash64(F.lit(seed), "length", "role", "text").alias(f"turn{seed}")
        for seed in (1, 2)]), "turns")
    totals = placed.groupBy("conv_id", "part").agg(
        F.bit_xor("turn1").alias("t1"), F.bit_xor("turn2").alias("t2"))
    earlier = totals.select("conv_id", "part", *[
        F.coalesce(F.bit_xor(f"t{s}").over(before), F.lit(0)).alias(f"e{s}") for s in (1, 2)])
    so_far = Window.partitionBy("conv_id", "part").orderBy("length").rowsBetween(
        Window.unboundedPreceding, 0)
    return placed.join(earlier, ["conv_id", "part"]).select(
        "conv_id", "part", "length", "role", "text", *[
            F.bit_xor(f"turn{s}").over(so_far).bitwiseXOR(F.col(f"e{s}")).alias(f"hash{s}")
            for s in (1, 2)])


def without_marks(text: Column) -> Column:
    """Text whose turn marks have a backslash after ``<``, one more if they have some already.

    No text can then open or close a turn; taking one backslash out of each gives the text back.
    """
    return F.regexp_replace(text, _MARK, r"<\\$1")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of each conversation that no longer one starts with.

    ``turns`` comes from :func:`numbered_turns`. Of equal conversations the lowest id stays. Both
    sides are reduced to distinct hashes first, so a greeting that opens a third of all
    conversations is one row in the join.
    """
    sizes = turns.groupBy("conv_id").agg(F.max("length").alias("turns"))
    sized = turns.join(sizes, "conv_id").select("conv_id", "turns", *_PREFIX)
    ends = sized.where("length = turns").groupBy(*_PREFIX).agg(F.min("conv_id").alias("conv_id"))
    inner = sized.where("length < turns").select(*_PREFIX).distinct()
    return ends.join(inner, _PREFIX, "left_anti").select("conv_id")


def chat_texts(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Maximal conversations as marked-up text: ``conv_id, part, first_turn, n_turns, text``.

    ``turns`` has ``conv_id, turn, role, text``. Null roles and texts count as empty, repeated turn
    rows as turns, and rows without a conversation are left out. A conversation is one row unless
    its turn numbers pass ``part_turns``; its parts in order then give the whole text. Turn marks inside
    roles and texts are escaped.
    """
    rows = written(numbered_turns(turns, part_turns), "prefixes")
    line = F.concat(F.lit("<|im_start|>"), without_marks(F.col("role")), F.lit("\n"),
                    without_marks(F.col("text")), F.lit("<|im_end|>\n"))
    return (rows.join(maximal_conversations(rows), "conv_id", "left_semi")
            .groupBy("conv_id", "part")
            .agg(F.sort_array(F.collect_list(F.struct("length", line.alias("line")))).alias("t"))
            .select("conv_id", "part", (F.col("t")[0]["length"] - 1).alias("first_turn"),
                    F.size("t").alias("n_turns"), F.array_join("t.line", "").alias("text")))
