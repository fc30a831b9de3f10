"""Data checks that guard every write.

A feed that is truncated, or a keyed input with a NULL or repeated key, is
rejected before anything is written.  Each check is one distributed
aggregation; only a handful of summary numbers reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataCheckError(ValueError):
    """Raised when an input fails a check; nothing has been written."""


@dataclass(frozen=True)
class KeyCheck:
    table: str
    n_rows: int
    n_null: int
    n_repeated_keys: int
    example: str | None

    @property
    def passed(self) -> bool:
        return self.n_null == 0 and self.n_repeated_keys == 0


def key_check(df: DataFrame, key: str, table: str = "input") -> KeyCheck:
    """Count rows, NULL keys and repeated keys of ``df`` in one pass.

    The per-key counts are partially aggregated on the map side, so a hot key
    costs one row per task in the shuffle.  Returns the total row count too,
    which callers use as a proven size bound (for example before a broadcast).
    """
    per_key = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    row = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.count(F.when(F.col("k").isNotNull() & (F.col("n") > 1), F.lit(1))).alias("n_rep"),
        F.min(F.when(F.col("k").isNotNull() & (F.col("n") > 1), F.col("k"))).alias("example"),
    ).first()
    return KeyCheck(table, int(row["n_rows"]), int(row["n_null"]), int(row["n_rep"]), row["example"])


def require_unique_key(df: DataFrame, key: str, table: str = "input") -> KeyCheck:
    """Raise :class:`DataCheckError` when ``key`` is NULL or repeated in ``df``."""
    check = key_check(df, key, table)
    if not check.passed:
        raise DataCheckError(
            f"{table}.{key}: {check.n_null} NULL key rows and {check.n_repeated_keys} "
            f"repeated keys (for example {check.example!r}); the load is refused")
    return check


def require_min_rows(n_rows: int, minimum: int, what: str) -> int:
    """Refuse a truncated feed: ``n_rows`` must be at least ``minimum``."""
    if n_rows < minimum:
        raise DataCheckError(
            f"{what}: {n_rows} rows, below the minimum of {minimum}; "
            "the feed looks truncated and is refused")
    return n_rows


def duplicate_keys(df: DataFrame, key: str | Column, table_name: str) -> DataFrame:
    """Rows ``(table_name, key_value, n)`` for each NULL or repeated key value.

    This is the quarantine view of a keyed input: every offending key with its
    row count, so the bad rows can be set aside and reported upstream.
    """
    k = F.col(key) if isinstance(key, str) else key
    return (df.groupBy(k.alias("key_value"))
              .agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("key_value").isNull() | (F.col("n") > 1))
              .select(F.lit(table_name).alias("table_name"), "key_value", "n"))
