"""Keyed writes expressed as joins.

Parquet snapshots are immutable, so every write is ``(old, input) -> new``:
an upsert is a full outer join, an update a left join, an insert an anti join.
A source-present flag (not ``coalesce``) decides whether a value is
overwritten, so a NULL in the source overwrites a value as a keyed UPSERT does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Above this many rows a side is never broadcast on our own initiative; AQE may
# still choose a broadcast after measuring the shuffled size at run time.
BROADCAST_MAX_ROWS = 1_000_000

_FLAG = "__source_present"


def broadcast_if_small(df: DataFrame, n_rows: int | None,
                       max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the side's row count is known and bounded."""
    if n_rows is not None and n_rows <= max_rows:
        return F.broadcast(df)
    return df


def _prefixed(df: DataFrame, key: str, prefix: str) -> DataFrame:
    return df.select(key, *[F.col(c).alias(prefix + c) for c in df.columns if c != key])


def upsert(target: DataFrame, source: DataFrame, key: str,
           columns: list[str] | None = None) -> DataFrame:
    """Insert new keys and overwrite ``columns`` on matched keys, NULL included.

    ``source`` must have unique keys (check with ``require_unique_key``).  Keys
    only in ``target`` keep every value; new keys get NULL in the columns that
    ``source`` does not carry.  The result has ``target``'s schema.
    """
    columns = columns or [c for c in source.columns if c != key]
    src = _prefixed(source.select(key, *columns), key, "s__").withColumn(_FLAG, F.lit(True))
    joined = target.join(src, key, "full")
    out = []
    for c in target.columns:
        if c == key:
            out.append(F.col(key))
        elif c in columns:
            out.append(F.when(F.col(_FLAG), F.col("s__" + c)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def update_matched(target: DataFrame, source: DataFrame, key: str,
                   columns: list[str] | None = None) -> DataFrame:
    """Overwrite ``columns`` on keys present in both; never insert or delete."""
    columns = columns or [c for c in source.columns if c != key]
    src = _prefixed(source.select(key, *columns), key, "s__").withColumn(_FLAG, F.lit(True))
    joined = target.join(src, key, "left")
    out = [F.when(F.col(_FLAG), F.col("s__" + c)).otherwise(F.col(c)).alias(c)
           if c in columns else F.col(c) for c in target.columns]
    return joined.select(*out)


def apply_overrides(base: DataFrame, overrides: DataFrame, key: str,
                    overrides_rows: int | None = None) -> DataFrame:
    """Lay manual rows over ``base``: a manual row wins whole and may add a key.

    The override table is hand-made and small; it is broadcast only when its
    checked row count is known to be bounded.
    """
    over = overrides.select(*base.columns)
    keys = broadcast_if_small(over.select(key), overrides_rows)
    return base.join(keys, key, "left_anti").unionByName(over)


def insert_missing(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Append the ``source`` rows whose key ``target`` lacks; never alter a row."""
    new_rows = source.select(*target.columns).join(target.select(key), key, "left_anti")
    return target.unionByName(new_rows)


def precedence_merge(layers: list[DataFrame], key: str, values: list[str]) -> DataFrame:
    """Merge keyed layers, later layers winning whole, in one shuffle.

    ``layers`` are in increasing precedence (for example current, feed,
    manual).  For each key the row of the highest layer that has the key
    supplies ``values`` -- NULLs included, a present row never falls through.
    Also returns, per layer i, ``n_<i>`` (the key's row count in that layer)
    and ``old_<i>`` (a struct of that layer's values, NULL when absent), and
    ``top`` (the winning layer), so callers can check keys and report
    provenance from the same aggregate.
    """
    tagged = None
    for i, layer in enumerate(layers):
        part = layer.select(key, *values, F.lit(i).alias("__layer"))
        tagged = part if tagged is None else tagged.unionByName(part)
    row = F.struct(*[F.col(v) for v in values])
    aggs = [F.max_by(row, "__layer").alias("__win"), F.max("__layer").alias("top")]
    for i in range(len(layers)):
        here = F.col("__layer") == i
        aggs.append(F.count(F.when(here, F.lit(1))).alias(f"n_{i}"))
        aggs.append(F.max(F.when(here, row)).alias(f"old_{i}"))
    merged = tagged.groupBy(key).agg(*aggs)
    return merged.select(key, *[F.col("__win")[v].alias(v) for v in values], "top",
                         *[c for i in range(len(layers)) for c in (f"n_{i}", f"old_{i}")])
