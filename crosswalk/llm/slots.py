"""Shards through fixed virtual slots.

A record's id hashes to one of ``SLOTS`` slots for good; a versioned map says
which shard holds a slot.  Adding a shard, or moving load, edits the map and so
moves whole slots, never single records.

NULL ids share one slot; repeated ids go to the same shard.  NULL texts have
no bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crosswalk.session import fresh_folder

SLOTS = 4096
SHARDS = 8


def slot_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def grow(shard_of: list[int], shards: int) -> list[int]:
    """Edit a map of ``shards`` shards for one more, which takes an even share from each."""
    held: dict[int, list[int]] = {}
    for slot, shard in enumerate(shard_of):
        held.setdefault(shard, []).append(slot)
    out = list(shard_of)
    while out.count(shards) < SLOTS // (shards + 1):
        fullest = max(held, key=lambda s: (len(held[s]), -s))
        out[held[fullest].pop()] = shards
    return out


def first_map(shards: int) -> list[int]:
    """The map that growing from one shard to ``shards`` leads to."""
    shard_of = [0] * SLOTS
    for n in range(1, shards):
        shard_of = grow(shard_of, n)
    return shard_of


def rebalance(shard_of: list[int], slot_bytes: dict[int, int], tolerance: float = 0.02) -> list[int]:
    """Move slots from the heaviest to the lightest shard until they differ by ``tolerance`` or no move helps."""
    out = list(shard_of)
    load = {s: 0 for s in set(out)}
    for slot, shard in enumerate(out):
        load[shard] += slot_bytes.get(slot, 0)
    while True:
        high, low = max(load, key=load.get), min(load, key=load.get)
        gap = load[high] - load[low]
        fits = [(slot_bytes.get(s, 0), s) for s in range(SLOTS) if out[s] == high and 0 < slot_bytes.get(s, 0) < gap]
        if gap <= tolerance * max(1, load[high]) or not fits:
            return out
        size, slot = min(fits, key=lambda x: (abs(x[0] - gap / 2), x[1]))
        out[slot] = low
        load[high] -= size
        load[low] += size


def store_map(spark: SparkSession, root: str, version: int, shard_of: list[int]) -> None:
    """Write one version of the map; earlier versions stay as they are."""
    rows = spark.createDataFrame(list(enumerate(shard_of)), "slot int, shard int")
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{root}/version={version}")


def read_map(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.schema("slot int, shard int").parquet(f"{root}/version={version}")


def slot_totals(df: DataFrame, slot: str, size: str) -> DataFrame:
    """Rows and bytes of every slot: at most SLOTS rows."""
    return df.groupBy(slot).agg(F.count(F.lit(1)).alias("slot_rows"), F.sum(size).alias("slot_bytes"))


def run_slot_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's shard among SHARDS, its position there, and its shard once there is one more."""
    root = fresh_folder(spark, "slot-map")
    current = first_map(SHARDS)
    store_map(spark, root, 1, current)
    store_map(spark, root, 2, grow(current, SHARDS))
    docs = (spark.read.parquet(f"{base_dir}/documents.parquet")
            .select("doc_id", slot_of(F.col("doc_id")).alias("virtual_slot"),
                    (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                    F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")))
    maps = (read_map(spark, root, 1).withColumnRenamed("slot", "virtual_slot")
            .join(read_map(spark, root, 2).select(F.col("slot").alias("virtual_slot"), F.col("shard").alias("grown_shard")),
                  "virtual_slot"))
    ahead = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = (maps.join(slot_totals(docs, "virtual_slot", "size"), "virtual_slot")
              .withColumn("start", F.coalesce(F.sum("slot_rows").over(ahead), F.lit(0))))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (docs.withColumn("place", F.row_number().over(inside) - 1)
            .join(F.broadcast(placed), "virtual_slot")  # SLOTS rows at most
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("start") + F.col("place")).cast("long").alias("slot"), "grown_shard",
                    "virtual_slot", "slot_bytes"))
