"""Shard records through virtual slots.

Records hash into a fixed number of slots, far more than there are shards. A small versioned table maps slots to
shards. Rebalancing edits that table: slots move whole, and every record whose slot stays keeps its shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192

SlotMap = dict[int, int]


def slot_of(*keys: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record. Records that agree in all keys, nulls included, share a slot."""
    return F.pmod(F.xxhash64(F.lit("slot"), *keys), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame) -> DataFrame:
    """Bytes and records per slot, from columns ``slot`` and ``size``; at most one row per slot."""
    return records.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records"))


def place_slots(loads: dict[int, int], shards: int) -> SlotMap:
    """A first map with near-equal bytes: the heaviest slot goes to the lightest shard, and so on."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot, size in sorted(loads.items(), key=lambda item: (-item[1], item[0])):
        load, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def move_slots(current: SlotMap, loads: dict[int, int], shards: int, tolerance: float = 0.02) -> SlotMap:
    """Edit a map for new loads or another number of shards, moving few slots.

    Slots of shards that no longer exist, and slots without a shard, are placed first. Then slots leave shards that
    are over the mean by more than ``tolerance`` for the lightest shard, as long as that narrows the gap.
    """
    edited = {slot: shard for slot, shard in current.items() if shard < shards}
    total = [0] * shards
    held: list[list[int]] = [[] for _ in range(shards)]
    for slot, shard in edited.items():
        total[shard] += loads.get(slot, 0)
        held[shard].append(slot)
    homeless = sorted(loads.keys() - edited.keys(), key=lambda slot: (-loads[slot], slot))
    for slot in homeless:
        shard = min(range(shards), key=lambda s: (total[s], s))
        edited[slot] = shard
        total[shard] += loads[slot]
        held[shard].append(slot)
    limit = (1 + tolerance) * sum(total) / shards
    for shard in sorted(range(shards), key=lambda s: -total[s]):
        for slot in sorted(held[shard], key=lambda slot: (-loads.get(slot, 0), slot)):
            if total[shard] <= limit:
                break
            target = min(range(shards), key=lambda s: (total[s], s))
            size = loads.get(slot, 0)
            if size and total[target] + size < total[shard]:
                edited[slot] = target
                total[shard] -= size
                total[target] += size
    return edited


def write_map(spark: SparkSession, folder: str, version: int, slot_map: SlotMap) -> None:
    """Store a map as a new version; earlier versions stay, and an existing version is an error."""
    rows = spark.createDataFrame(sorted(slot_map.items()), "slot int, shard int").coalesce(1)
    rows.write.parquet(f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """The ``slot, shard`` table of one version, by default the newest."""
    maps = spark.read.schema("slot int, shard int, version int").parquet(folder)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return maps.where(F.col("version") == version).select("slot", "shard")


def shard_records(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``position``, the record's place within its shard, without gaps from 0.

    ``records`` has ``slot`` and ``size``. Places are counted within each slot and shifted by the records of the
    shard's earlier slots, so no task ever holds a whole shard. Rows equal in all ``order`` columns are
    interchangeable.
    """
    earlier = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        slot_loads(records)
        .join(slot_map, "slot")
        .select("slot", "shard", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("__start"))
    )
    place = F.row_number().over(Window.partitionBy("slot").orderBy(*order)) - 1
    return (
        records.withColumn("__place", place)
        .join(starts, "slot")
        .withColumn("position", (F.col("__start") + F.col("__place")).cast("long"))
        .drop("__start", "__place")
    )
