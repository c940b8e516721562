"""Placing records in shards through a fixed number of virtual slots.

A record's id hashes it into one of a few thousand slots, for good. Bytes are summed per slot,
and a small table says which shard holds which slot. Rebalancing edits that table, moving as
few slots as it can, and stores it as a new version; no record is hashed anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
#: Shards may differ by this share of their mean size before slots are moved.
TOLERANCE = 0.002

_MAP_SCHEMA = "version int, slot int, shard int"


def slot_of(id_column: str, slots: int = SLOTS):
    """The virtual slot of a record; a null id counts as an id of its own."""
    return F.pmod(F.xxhash64(F.col(id_column)), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame, size_column: str, slot_column: str) -> dict[int, int]:
    """Bytes in each slot that has records: at most ``SLOTS`` numbers, whatever the input."""
    return {r[0]: r[1] for r in
            records.groupBy(slot_column).agg(F.sum(size_column)).collect()}


def initial_map(shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Slots dealt to shards in turn, before any size is known."""
    return {slot: slot % shards for slot in range(slots)}


def rebalance(slot_map: dict[int, int], sizes: dict[int, int], shards: int,
              tolerance: float = TOLERANCE) -> dict[int, int]:
    """``slot_map`` edited so that shards 0 to ``shards - 1`` hold nearly equal bytes.

    Slots of shards that no longer exist move first. Then, again and again, the largest shard
    gives the smallest one the slot that best evens the two, until they differ by no more than
    ``tolerance`` of the mean, or no slot would help.
    """
    edited, held = {}, [0] * shards
    homeless = []
    for slot, shard in slot_map.items():
        if shard < shards:
            edited[slot] = shard
            held[shard] += sizes.get(slot, 0)
        else:
            homeless.append(slot)
    for slot in sorted(homeless, key=lambda s: (-sizes.get(s, 0), s)):
        edited[slot] = held.index(min(held))
        held[edited[slot]] += sizes.get(slot, 0)
    mean = sum(held) / shards
    while max(held) - min(held) > tolerance * mean:
        heavy, light = held.index(max(held)), held.index(min(held))
        gap = held[heavy] - held[light]
        movable = [s for s, shard in edited.items() if shard == heavy and 0 < sizes.get(s, 0) < gap]
        if not movable:
            break
        slot = min(movable, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        edited[slot] = light
        held[heavy] -= sizes[slot]
        held[light] += sizes[slot]
    return edited


def store_map(spark: SparkSession, path: str, version: int, slot_map: dict[int, int]) -> None:
    """Add a version of the map to the table at ``path``; earlier versions stay readable."""
    rows = [(version, slot, shard) for slot, shard in sorted(slot_map.items())]
    spark.createDataFrame(rows, _MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """``slot`` and ``shard`` of one version of the map, the latest by default."""
    maps = spark.read.schema(_MAP_SCHEMA).parquet(path)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return maps.where(F.col("version") == version).select("slot", "shard")


def place(records: DataFrame, slot_map: DataFrame, id_column: str,
          slot_column: str = "virtual_slot") -> DataFrame:
    """``records`` with their ``shard`` and their ``position`` in it, gapless from 0.

    Positions follow slot and id. They come from the counts per slot and a numbering inside
    each slot, so no shard has to pass through one task. ``slot_map`` has one row per slot.
    """
    counts = records.groupBy(F.col(slot_column).alias("slot")).agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_map.join(counts, "slot").select(
        F.col("slot").alias(slot_column), "shard",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy(slot_column).orderBy(id_column))
    return (records.withColumn("inside", inside).join(F.broadcast(offsets), slot_column)
            .withColumn("position", F.col("offset") + F.col("inside") - 1)
            .drop("offset", "inside"))
