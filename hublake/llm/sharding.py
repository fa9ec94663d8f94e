"""Sharding through fixed virtual slots.

A record's key is hashed into one of a few thousand slots for good. A small,
versioned map says which shard holds each slot. It is made from the bytes in each
slot, so that shards get near equal sizes, and it is edited when they drift apart
or a shard is added: only the records of the slots that move are copied.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hublake.llm.staging import stage, with_running_total
from hublake.session import scratch_folder

SLOTS = 4096
MAP_SCHEMA = "version int, slot int, shard int"


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The record's slot; null keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def balanced_map(slot_bytes: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Shard of every slot, empty ones included: largest slots first, each to the lightest shard."""
    load = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(range(slots), key=lambda s: (-slot_bytes.get(s, 0), s)):
        size, shard = heapq.heappop(load)
        placed[slot] = shard
        heapq.heappush(load, (size + slot_bytes.get(slot, 0), shard))
    return placed


def rebalanced_map(current: dict[int, int], slot_bytes: dict[int, int], shards: int,
                   tolerance: float = 0.01) -> dict[int, int]:
    """Edit ``current`` until no shard is above the mean by more than ``tolerance``.

    Slots of shards that no longer exist move first. Then the heaviest shard gives
    the largest slot that fits to the lightest one, so few bytes move.
    """
    edited = dict(current)
    held: list[set[int]] = [set() for _ in range(shards)]
    load = [0] * shards
    homeless = []
    for slot, shard in edited.items():
        if shard < shards:
            held[shard].add(slot)
            load[shard] += slot_bytes.get(slot, 0)
        else:
            homeless.append(slot)

    def move(slot: int, to: int) -> None:
        edited[slot] = to
        held[to].add(slot)
        load[to] += slot_bytes.get(slot, 0)

    for slot in sorted(homeless, key=lambda s: (-slot_bytes.get(s, 0), s)):
        move(slot, load.index(min(load)))
    mean = sum(load) / shards
    while max(load) > mean * (1 + tolerance):
        high, low = load.index(max(load)), load.index(min(load))
        gap = load[high] - load[low]
        fits = [s for s in held[high] if 0 < slot_bytes.get(s, 0) < gap]
        if not fits:
            break
        slot = min(fits, key=lambda s: (abs(slot_bytes[s] - min(load[high] - mean, mean - load[low])), s))
        held[high].remove(slot)
        load[high] -= slot_bytes[slot]
        move(slot, low)
    return edited


def stored_map(spark: SparkSession, maps: str) -> tuple[int, dict[int, int]]:
    """Newest version of the slot-to-shard map stored in ``maps`` and its number; 0 and no slots without one."""
    try:
        versions = spark.read.schema(MAP_SCHEMA).parquet(maps)
    except AnalysisException:
        return 0, {}
    newest = versions.agg(F.max("version")).first()[0] or 0
    return newest, {r["slot"]: r["shard"] for r in versions.filter(F.col("version") == newest).collect()}


def assign_shards(records: DataFrame, shards: int, slots: int = SLOTS, maps: str | None = None) -> DataFrame:
    """Place every row of ``records`` (key, size, check) in a shard by near equal bytes.

    Adds ``slot``, ``shard`` and ``place``: the row's position in its shard,
    gapless from 0, by slot, then key, then check. Repeated rows count each time,
    in either order. An empty table gives an empty result.

    ``maps`` is the folder of the versioned slot-to-shard map. The newest version there is
    edited where the bytes of today's records ask for it, so most records stay where
    they are; changes are stored as the next version. Without a stored map, the first
    version is made; without a folder, it goes to a new one. A stored map keeps its number of slots.
    """
    spark = records.sparkSession
    maps = maps or scratch_folder(spark, "slot-map")
    version, current = stored_map(spark, maps)
    slots = len(current) or slots
    slotted = stage(records.withColumn("slot", slot_of(F.col("key"), slots)), "slotted")
    # One row per slot, so at most ``slots`` rows reach the driver.
    slot_bytes = {r["slot"]: r["bytes"] for r in
                  slotted.groupBy("slot").agg(F.sum("size").alias("bytes")).collect()}
    edited = rebalanced_map(current, slot_bytes, shards) if current else balanced_map(slot_bytes, shards, slots)
    if edited != current:
        version += 1
        # One file, so a version is there whole or not at all.
        (spark.createDataFrame([(version, slot, shard) for slot, shard in sorted(edited.items())], MAP_SCHEMA)
         .coalesce(1).write.mode("append").parquet(maps))
    shard_of = spark.read.schema(MAP_SCHEMA).parquet(maps).filter(F.col("version") == version)
    placed = slotted.join(F.broadcast(shard_of.select("slot", "shard")), "slot")
    return with_running_total(placed, "shard", "slot", ["key", "check"], F.lit(1), "place")
