"""Mix sources to target shares of words.

Each source's documents fall into hashed blocks.  A source whose target
exceeds its size gives whole blocks several times, the rest comes from blocks
in permuted order that still fit.  A splitting tree halves the block copies
again and again, which draws each shard's quota of every source from the
multivariate hypergeometric distribution; shards then take disjoint runs of
each source's permuted blocks, and documents are put in random order inside a
shard.  Everything derives from hashes, so reruns agree.

NULL texts have no words, and sources without words have target 0; NULL is a
source of its own, the last.  Repeated rows are taken alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crosswalk.operators.graph import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
BLOCKS = 512
SPLITS = 3
MOST_COPIES = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Per source its words and target: shares by weight, none above MOST_COPIES times its size.

    Sources are few (one row each here).  With sources in order of size over
    weight, the first ones reach their limits and the others share what is left.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cycle = F.array(*map(F.lit, weights))
    s = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
         .withColumn("weight", F.get(cycle, F.pmod(F.row_number().over(names) - 1, F.lit(len(weights)))))
         .withColumn("most", F.col("source_size") * MOST_COPIES)
         .withColumn("full_at", F.col("most") / F.col("weight"))
         .withColumn("left", F.sum("source_size").over(everything) - F.sum("most").over(filling) + F.col("most"))
         .withColumn("share", F.col("left") / (F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight")))
         .withColumn("level", F.max(F.when(F.col("share") <= F.col("full_at"), F.col("share"))).over(everything)))
    return s.select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")).alias("target"))


def _block_copies(blocks: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """How often each block is taken: everywhere the whole part, once more where it still fits."""
    order = F.array_sort(F.collect_list(F.struct(F.xxhash64("block", F.lit(seed)).alias("at"), "block", "words")))
    per_source = blocks.groupBy("source").agg(order.alias("blocks"))  # BLOCKS entries at most
    t = (per_source.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
         .withColumn("whole", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int"))
         .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    empty = F.struct(F.col("rest").alias("rest"), F.expr("array_repeat(0, 0)").alias("extra"))

    def take(state, block):
        fits = block["words"] <= state["rest"]
        return F.struct((state["rest"] - F.when(fits, block["words"]).otherwise(0)).alias("rest"),
                        F.when(fits, F.array_append(state["extra"], block["block"])).otherwise(state["extra"]).alias("extra"))
    taken = t.withColumn("extra", F.aggregate("blocks", empty, take, lambda s: s["extra"]))
    return (taken.select("source", "source_size", "target", "whole", "extra", F.inline("blocks"))
            .select("source", "source_size", "target", "block", "at",
                    F.least(F.col("whole") + F.array_contains("extra", F.col("block")).cast("int"), F.lit(MOST_COPIES)).alias("copies")))


def _shards(copies: DataFrame, splits: int, seed: int) -> DataFrame:
    """The shard of each block copy: quotas from the splitting tree, then disjoint runs of permuted blocks."""
    units = copies.where("copies > 0").select("source", "block", "at", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    tree = units.withColumn("shard", F.lit(0))
    for level in range(splits):
        lot = Window.partitionBy("shard").orderBy(F.xxhash64("source", "block", "copy", F.lit(seed + level)), "source", "block", "copy")
        tree = tree.withColumn("shard", F.col("shard") * 2 + F.ntile(2).over(lot) - 1)
    runs = Window.partitionBy("source").orderBy("shard")
    quotas = (tree.groupBy("source", "shard").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("end", F.sum("n").over(runs)).withColumn("start", F.col("end") - F.col("n")))
    drawn = units.withColumn("place", F.row_number().over(Window.partitionBy("source").orderBy("copy", "at", "block")) - 1)
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("place") >= F.col("start")) & (F.col("place") < F.col("end"))
    return (drawn.join(quotas.withColumnRenamed("source", "of"), same).select("source", "block", "shard")
            .groupBy("source", "block").agg(F.array_sort(F.collect_list("shard")).alias("shards")))


def mix_sources(df: DataFrame, **options) -> DataFrame:
    """Add each document's ``size``, ``source_size``, ``target`` and ``shards``, one entry per time it is taken.

    Columns that have one of these names already are replaced.
    """
    planned = _with_plan(df, **options)
    return planned.drop(*_ADDED).withColumnsRenamed({"__" + name: name for name in _ADDED})


_ADDED = ("size", "source_size", "target", "shards")


def _with_plan(df: DataFrame, weights: tuple[int, ...] = (1, 2, 3), splits: int = SPLITS, seed: int = 7) -> DataFrame:
    """``df`` with the columns of the mix under names of their own."""
    own = df.columns
    sized = df.withColumns({"__size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
                            "__block": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")})
    blocks = cut_lineage(sized.groupBy("source", F.col("__block").alias("block")).agg(F.sum("__size").alias("words")))
    targets = source_targets(blocks.withColumnRenamed("words", "size"), weights)
    copies = cut_lineage(_block_copies(blocks, targets, seed))
    shards = _shards(copies, splits, seed).withColumnsRenamed({"source": "__s", "block": "__b"})
    same = F.col("source").eqNullSafe(F.col("__s")) & (F.col("block") == F.col("__b"))
    plan = cut_lineage(copies.join(shards, same, "left").select(
        F.col("source").alias("__source"), F.col("block").alias("__of"), F.col("source_size").alias("__source_size"),
        F.col("target").alias("__target"), F.coalesce("shards", F.array().cast("array<int>")).alias("__shards")))
    if plan.count() <= 200_000:  # rows of some 50 bytes; more sources than that are joined by shuffling
        plan = F.broadcast(plan)
    found = sized.join(plan, sized.source.eqNullSafe(plan["__source"]) & (sized["__block"] == plan["__of"]))
    return found.select(*own, *["__" + name for name in _ADDED])


def mixed_documents(df: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, in random order inside its shard."""
    taken = _with_plan(df, **options).select(*df.columns, F.posexplode("__shards").alias("__copy", "__shard"))
    order = F.xxhash64("doc_id", "__copy")
    return taken.repartition("__shard", F.pmod(order, F.lit(64))).sortWithinPartitions("__shard", order).select(*df.columns)


def run_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.size("shards")).alias("taken"), "shards")
