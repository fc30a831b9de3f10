"""Grouping operators: invert a map, settle competing claims, pick the newest.

All of them aggregate partially on the map side before the shuffle, so a key
that holds a large share of the rows sends one partial row per task, not all
its rows, across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_list(values: Column) -> Column:
    """Ascending binary order with NULL elements last."""
    return F.array_sort(values)


def collect_all(member: Column) -> Column:
    """``collect_list`` that keeps NULL members (wrapped in a struct first)."""
    return F.transform(F.collect_list(F.struct(member.alias("m"))), lambda e: e["m"])


def collect_members(df: DataFrame, key: str, member: str,
                    out: str = "issns") -> DataFrame:
    """Invert ``member -> key`` rows into one row per key with its member list.

    Repeated rows give repeated elements and NULL members are kept; the list
    is sorted (NULLs last) so equal groups compare equal.  One group is one row,
    so a key's list must fit in a task: true for ISSNs of one journal.
    """
    return df.groupBy(key).agg(sorted_list(collect_all(F.col(member))).alias(out))


def resolve_claims(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key with the maximum of each column, taken independently."""
    return df.groupBy(key).agg(*[F.max(c).alias(c) for c in columns])


def min_candidates(df: DataFrame, key: str, columns: list[str], out: str = "pick") -> DataFrame:
    """Per key, the minimum of each candidate column and the first non-NULL minimum.

    Columns are ranked: ``out`` is the minimum of the first column when it has
    one, else of the second, and so on.  Minimums use binary string order.
    """
    mins = [F.min(c).alias(c) for c in columns]
    return df.groupBy(key).agg(*mins).withColumn(out, F.coalesce(*[F.col(c) for c in columns]))
