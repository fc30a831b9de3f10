"""Ordered computations per group that stay parallel when one group is huge.

A window partitioned by group sends each group to one task, so a group that
holds a third of the rows would be processed by one task.  These operators
instead range-partition the rows by (group, order): a group's rows stay
contiguous, and a large group is cut into several *segments* (one per range
partition), each processed by its own task.  The per-segment results are
then stitched across segment boundaries using one small row per (segment,
group), which even the largest group has at most as many of as there are
partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crosswalk.operators.graph import cut_lineage

SEG = "__seg"


def range_segments(df: DataFrame, keys: list[str], order: list[str],
                   num_partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` by keys then order and tag rows with their segment.

    Equal (keys, order) values never straddle two segments.  The result is
    checkpointed so that the segment numbers are stable for every later use.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(n, *keys, *order).withColumn(SEG, F.spark_partition_id())
    return cut_lineage(tagged)


def count_changes(df: DataFrame, keys: list[str], order: list[str], value: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Per group, how many rows differ in ``value`` from the previous row in ``order``.

    NULL is a value like any other (NULL after NULL is no change).  Returns
    (keys..., n_changes).
    """
    seg = range_segments(df.select(*keys, *order, value), keys, order, num_partitions)
    boxed = F.struct(F.col(value).alias("v"))
    inner = Window.partitionBy(SEG, *keys).orderBy(*order)
    prev = F.lag(boxed).over(inner)
    marked = seg.select(SEG, *keys, *order, boxed.alias("__box"),
                        (prev.isNotNull() & ~prev["v"].eqNullSafe(F.col(value))).alias("__chg"))
    ordering = F.struct(*[F.col(c) for c in order])
    per_seg = marked.groupBy(SEG, *keys).agg(
        F.count(F.when(F.col("__chg"), F.lit(1))).alias("__inside"),
        F.min_by("__box", ordering).alias("__first"),
        F.max_by("__box", ordering).alias("__last"))
    across = Window.partitionBy(*keys).orderBy(SEG)
    before = F.lag("__last").over(across)
    edge = before.isNotNull() & ~before["v"].eqNullSafe(F.col("__first")["v"])
    stitched = per_seg.select(*keys, "__inside", edge.cast("long").alias("__edge"))
    return stitched.groupBy(*keys).agg(
        (F.sum("__inside") + F.sum("__edge")).cast("long").alias("n_changes"))


def later_minimum(df: DataFrame, keys: list[str], order: str, value: Column, wanted: Column,
                  out: str = "later_min", num_partitions: int | None = None) -> DataFrame:
    """For rows where ``wanted`` holds: the minimum of ``value`` over rows of the
    same group with a strictly greater ``order`` (a numeric column).

    Returns the wanted rows of ``df`` with the extra column ``out`` (NULL when
    no later row has a value).
    """
    base = df.select("*", value.alias("__v"), wanted.alias("__want"))
    seg = range_segments(base, keys, [order], num_partitions)
    inner = (Window.partitionBy(SEG, *keys).orderBy(F.desc(order))
                   .rangeBetween(Window.unboundedPreceding, -1))  # grows row by row, so one pass suffices
    local = (seg.select("*", F.min("__v").over(inner).alias("__local"))
                .where(F.col("__want")))
    tails = seg.groupBy(SEG, *keys).agg(F.min("__v").alias("__segmin"))
    after = Window.partitionBy(*keys).orderBy(F.desc(SEG)).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(SEG, *keys, F.min("__segmin").over(after).alias("__carry"))
    joined = local.join(carry, [SEG, *keys], "left")
    result = F.least(F.col("__local"), F.col("__carry"))
    return joined.select(*df.columns, result.alias(out))


def periods(events: DataFrame, keys: list[str], at: str, parts: list[str],
            values: Callable[[dict[str, Column]], list[Column]], num_partitions: int | None = None) -> DataFrame:
    """The longest periods in which a group's values stay the same.

    ``events`` has one row per group and instant ``at``; each of ``parts`` (any
    type) holds what became current then, NULL where nothing did, and stays
    current until its next non-NULL event.  ``values`` computes the result's
    value columns from the current parts.  Returns (keys..., valid_from,
    valid_to, values...); ``valid_to`` is NULL for a group's last period.

    What a group carries over from one segment to the next is one row per
    segment border, so those rows are broadcast.
    """
    seg = range_segments(events.select(*keys, at, *parts), keys, [at], num_partitions)
    forward = Window.partitionBy(SEG, *keys).orderBy(at)
    left = seg.groupBy(SEG, *keys).agg(*[F.max_by(p, F.when(F.col(p).isNotNull(), F.col(at))).alias(p) for p in parts])
    earlier = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    carried = left.select(SEG, *keys, F.count(F.lit(1)).over(earlier).alias("__since"),
                          *[F.last(p, ignorenulls=True).over(earlier).alias("__old_" + p) for p in parts])
    rows = _at_borders(seg, carried.where("__since > 0"), keys)
    current = {p: F.coalesce(F.last(p, ignorenulls=True).over(forward), F.col("__old_" + p)) for p in parts}
    rows = rows.select(SEG, *keys, at, "__since", *["__old_" + p for p in parts], *[c.alias(p) for p, c in current.items()])
    rows = rows.select(SEG, *keys, at, F.struct(*values({p: F.col(p) for p in parts})).alias("__new"),
                       F.when(F.col("__since") > 0, F.struct(*values({p: F.col("__old_" + p) for p in parts}))).alias("__carried"))
    before = F.coalesce(F.lag("__new").over(forward), F.col("__carried"))
    rows = rows.withColumn("__before", before).withColumn(
        "__starts", F.col("__before").isNull() | ~F.col("__before").eqNullSafe(F.col("__new")))
    later = Window.partitionBy(*keys).orderBy(F.desc(SEG)).rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy(SEG, *keys).agg(F.min(F.when(F.col("__starts"), F.col(at))).alias("__first"))
    followed = firsts.select(SEG, *keys, F.min("__first").over(later).alias("__next"))
    starts = rows.where("__starts")
    out = _at_borders(starts, followed.where("__next is not null"), keys)
    return out.select(*keys, F.col(at).alias("valid_from"),
                      F.coalesce(F.lead(at).over(forward), F.col("__next")).alias("valid_to"), "__new.*")


def _at_borders(rows: DataFrame, carried: DataFrame, keys: list[str]) -> DataFrame:
    """Add what ``carried`` holds for the groups cut by a segment border, one row a border."""
    names = [SEG, *keys]
    side = carried.select(*[F.col(c).alias("__k_" + c) for c in names], *[c for c in carried.columns if c not in names])
    same = [F.col(c).eqNullSafe(F.col("__k_" + c)) for c in names]
    return rows.join(F.broadcast(side), same, "left").drop(*["__k_" + c for c in names])
