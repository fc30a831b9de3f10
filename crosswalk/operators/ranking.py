"""Top-k with ties, computed without a single-partition window.

The k largest values are found with a distributed ``orderBy().limit()`` (each
task keeps k rows); every row at or above the k-th value is kept.  At most k
distinct values lie at or above it, so their ranks are computed from at most k
numbers and attached as a literal map: no task ever holds all groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank (1 + number of rows with a greater ``value``) is at most ``k``.

    NULL values are never ranked.
    """
    ranked_input = df.where(F.col(value).isNotNull())
    top = [r[0] for r in ranked_input.select(value).orderBy(F.col(value).desc()).limit(k).collect()]
    if not top:
        return ranked_input.withColumn(rank_col, F.lit(None).cast("int")).limit(0)
    threshold = top[-1]
    kept = ranked_input.where(F.col(value) >= F.lit(threshold))
    counts = {r[0]: r[1] for r in kept.groupBy(value).count().collect()}
    ranks, above = {}, 0
    for v in sorted(counts, reverse=True):
        ranks[v] = above + 1
        above += counts[v]
    pairs = []
    for v, r in ranks.items():
        pairs += [F.lit(v), F.lit(r)]
    return kept.withColumn(rank_col, F.element_at(F.create_map(*pairs), F.col(value)).cast("int"))
