"""Deal records into shards of near-equal size through a fixed set of virtual slots.

Records hash into thousands of slots. Only the bytes per slot decide which shard owns a slot,
and that ownership is a small versioned table. Rebalancing edits the table: a few slots move,
and every other record stays in its shard.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.columns import text_hash, text_or_empty, written

N_SLOTS = 8192
#: Bytes that each record takes besides its text.
RECORD_OVERHEAD = 16


def first_owners(n_shards: int, n_slots: int = N_SLOTS) -> list[int]:
    """Version 0 of a slot map: slots dealt round robin."""
    return [slot % n_shards for slot in range(n_slots)]


def rebalanced(owners: list[int], loads: list[int], n_shards: int) -> list[int]:
    """Edit a slot map so that the shards carry near-equal loads.

    Shards above the mean give up slots, largest first, and the freed slots go to the lightest
    shards. Moves between the heaviest and the lightest shard then even out the rest. Slots of
    shards that no longer exist are freed too. Works on the slot list only, whatever the number
    of records.
    """
    mean = sum(loads) / n_shards
    held: list[list[int]] = [[] for _ in range(n_shards)]
    freed = []
    for slot, shard in enumerate(owners):
        (held[shard] if shard < n_shards else freed).append(slot)
    totals = [sum(loads[s] for s in slots) for slots in held]
    for shard, slots in enumerate(held):
        slots.sort(key=lambda s: (loads[s], s))
        while slots and totals[shard] > mean:
            slot = slots.pop()
            totals[shard] -= loads[slot]
            freed.append(slot)
    heap = [(total, shard) for shard, total in enumerate(totals)]
    heapq.heapify(heap)
    for slot in sorted(freed, key=lambda s: (-loads[s], s)):
        total, shard = heapq.heappop(heap)
        held[shard].append(slot)
        totals[shard] = total + loads[slot]
        heapq.heappush(heap, (totals[shard], shard))
    for _ in range(len(owners)):
        heavy = max(range(n_shards), key=totals.__getitem__)
        light = min(range(n_shards), key=totals.__getitem__)
        gap = totals[heavy] - totals[light]
        useful = [s for s in held[heavy] if 0 < loads[s] < gap]
        if not useful:
            break
        slot = min(useful, key=lambda s: abs(2 * loads[s] - gap))
        held[heavy].remove(slot)
        held[light].append(slot)
        totals[heavy] -= loads[slot]
        totals[light] += loads[slot]
    edited = list(owners)
    for shard, slots in enumerate(held):
        for slot in slots:
            edited[slot] = shard
    return edited


def save_map(spark: SparkSession, path: str, version: int, owners: list[int]) -> None:
    """Store one version of a slot map: ``virtual_slot, shard`` under ``version=N``."""
    values = F.from_json(F.lit(json.dumps(owners)), "array<int>")
    (spark.range(1).select(F.posexplode(values).alias("virtual_slot", "shard"))
     .coalesce(1).write.mode("errorifexists").parquet(f"{path}/version={version}"))


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version={version}")


def measured(docs: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """Size, checksum and virtual slot of each record; the texts stay in the scan.

    Null texts have no bytes. Records without an id are spread by their text's checksum.
    """
    text = F.col("text").cast("string")
    rows = docs.select(
        F.col("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"))
    slot = F.pmod(text_hash(F.concat_ws(" ", "doc_id", "text_crc32"), 1), F.lit(n_slots))
    return rows.withColumn("virtual_slot", slot.cast("int"))


def shard_by_bytes(docs: DataFrame, n_shards: int, map_path: str,
                   n_slots: int = N_SLOTS) -> DataFrame:
    """Put every record of ``docs`` (``doc_id, text``) into one of ``n_shards`` shards.

    Stores the round-robin map as version 0 and the balanced one as version 1 under
    ``map_path``. Returns ``doc_id, size, text_crc32, shard, slot``, where ``slot`` is the place
    in the shard, counted from 0 without gaps. Repeated rows are records of their own; an empty
    table gives an empty result. Places are numbered inside each virtual slot and then shifted by
    the slot's offset, so no task ever orders a whole shard.
    """
    spark = docs.sparkSession
    rows = written(measured(docs, n_slots), "sharding")
    per_slot = {r[0]: (r[1], r[2]) for r in rows.groupBy("virtual_slot").agg(
        F.sum("size"), F.count(F.lit(1))).collect()}  # at most n_slots rows
    loads = [per_slot.get(slot, (0, 0))[0] for slot in range(n_slots)]
    owners = first_owners(n_shards, n_slots)
    save_map(spark, map_path, 0, owners)
    save_map(spark, map_path, 1, rebalanced(owners, loads, n_shards))

    counts = rows.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(
        Window.unboundedPreceding, -1)
    owned = (load_map(spark, map_path, 1).join(counts, "virtual_slot")
             .select("virtual_slot", "shard",
                     F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    place = F.row_number().over(
        Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("place", place)
            .join(F.broadcast(owned), "virtual_slot")  # one row per virtual slot
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("offset") + F.col("place") - 1).alias("slot")))
