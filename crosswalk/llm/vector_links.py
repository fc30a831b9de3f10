"""Near-duplicate vectors: every pair of at least a given cosine, through pivot cells.

On unit vectors a cosine of c is a distance of sqrt(2 - 2c), so all links lie
within one radius.  Some of the vectors serve as pivots, and each vector's home
is the cell of its nearest pivot.  By the triangle inequality a vector can only
link into another cell if that pivot is at most two radii further away than its
own; it is then sent there too.  Each cell is joined on its own, and a pair is
compared in one cell only, the lower of its two homes.

Equal vectors are compared once, so a large group of copies costs one row.  A
crowded cell is dealt into groups of about ``GROUP`` home vectors, each met by
all vectors of the cell in turn.  A task holds one such group and reports per
vector its number of links and one vector it hangs together with, not the
pairs.  Where vectors have no closeness to speak of, as random ones of many
dimensions, no cell can be left out and the work is that of comparing all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.llm.vectors import all_finite, matrix, same_width
from crosswalk.operators.graph import connected_components, cut_lineage

MIN_COSINE = 0.95
CELL = 8192         # vectors for each pivot
MAX_PIVOTS = 1024   # the pivots go to every task
GROUP = 2048        # home vectors compared at a time
_TILE = 1024

_PLACED = "cell int, node long, copies long, vector {}, away boolean"


def _unit(column: pa.Array) -> np.ndarray:
    x = matrix(column)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of very small or large entries would vanish or overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def place_in_cells(nodes: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """Each vector in its home cell and, marked ``away``, in the lower cells that it could link into."""
    step = max(1, 65536 // max(1, len(pivots)))

    def place(batches):
        for whole in batches:
            for start in range(0, len(whole), step):
                batch = whole.slice(start, step)
                far = np.sqrt(np.maximum(2 - 2 * _unit(batch.column("vector")) @ pivots.T, 0))
                home = far.argmin(axis=1)
                near = far <= far.min(axis=1, keepdims=True) + 2 * radius + 1e-9
                row, cell = np.nonzero(near & (np.arange(len(pivots)) <= home[:, None]))
                columns = [batch.column(name).take(pa.array(row)) for name in ("node", "copies", "vector")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell, pa.int32()), *columns, pa.array(cell != home[row])],
                    ["cell", "node", "copies", "vector", "away"])
    return nodes.mapInArrow(place, _PLACED.format(nodes.schema["vector"].dataType.simpleString()))


def _linked(home: tuple, other: tuple, min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Links between two sets of (node, copies, unit vector), or inside one set given twice."""
    for start in range(0, len(other[0]), _TILE):
        node, copies, unit = (part[start:start + _TILE] for part in other)
        a, b = np.nonzero(home[2] @ unit.T >= min_cosine)
        if home is other:
            a, b = a[a < b + start], b[a < b + start]
        if not len(a):
            continue
        ends = np.concatenate([home[0][a], node[b]])
        met = np.concatenate([copies[b], home[1][a]])
        names, at = np.unique(ends, return_inverse=True)
        links = np.zeros(len(names), np.int64)
        np.add.at(links, at, met)
        left, right, lowest = at[:len(a)], at[len(a):], np.arange(len(names))
        while True:  # the lowest vector that each one hangs together with here
            low = np.minimum(lowest[left], lowest[right])
            after = lowest.copy()
            np.minimum.at(after, left, low)
            np.minimum.at(after, right, low)
            if (after == lowest).all():
                break
            lowest = after
        yield pa.RecordBatch.from_pydict({"node": names, "links": links, "other": names[lowest]})


def join_cells(placed: DataFrame, min_cosine: float) -> DataFrame:
    """(node, links, other): per vector and comparison its links met and a vector joined to it."""
    sizes = placed.where("not away").groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / GROUP).cast("int").alias("groups"))
    dealt = placed.join(F.broadcast(sizes), "cell")  # one row a pivot
    own = F.pmod(F.xxhash64("node"), F.col("groups")).cast("int")
    dealt = (dealt.withColumn("own", F.when(F.col("away"), F.col("groups")).otherwise(own))
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.least("own", F.col("groups") - 1))))
             .withColumn("visits", F.col("group") != F.col("own")))

    def compare(batches):
        key, parts, home = None, [], None

        def complete():
            return tuple(np.concatenate(part) for part in zip(*parts)) if parts else None
        for batch in batches:
            cell, group = batch.column("cell").to_numpy(), batch.column("group").to_numpy()
            visits = batch.column("visits").to_numpy(zero_copy_only=False)
            rows = (batch.column("node").to_numpy(), batch.column("copies").to_numpy(), _unit(batch.column("vector")))
            changed = (cell[1:] != cell[:-1]) | (group[1:] != group[:-1]) | (visits[1:] != visits[:-1])
            cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), len(cell)]
            for i, j in zip(cuts[:-1], cuts[1:]):
                if i == j:
                    continue
                if (cell[i], group[i]) != key:
                    if home is None and parts:
                        home = complete()
                        yield from _linked(home, home, min_cosine)
                    key, parts, home = (cell[i], group[i]), [], None
                some = tuple(part[i:j] for part in rows)
                if not visits[i]:
                    parts.append(some)
                    continue
                if home is None and parts:
                    home = complete()
                    yield from _linked(home, home, min_cosine)
                if home is not None:
                    yield from _linked(home, some, min_cosine)
        if home is None and parts:
            home = complete()
            yield from _linked(home, home, min_cosine)
    return (dealt.select("cell", "group", "visits", "node", "copies", "vector").repartition("cell", "group")
            .sortWithinPartitions("cell", "group", "visits").mapInArrow(compare, "node long, links long, other long"))


def linked_vectors(df: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per row of (vec_id, vector): n_links, component_id (the smallest id it hangs together with) and kept.

    ``kept`` marks one vector of each component.  Rows without an id and
    vectors that are NULL, empty, zero or hold NULL or non-finite entries link
    with nothing and are kept.  A shorter vector counts as filled up with
    zeros.  Different vectors under one id count as one: each has the links of all.
    """
    moves = F.col("vec_id").isNotNull() & all_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    rows = df.select("vec_id", "vector", F.coalesce(moves, F.lit(False)).alias("live"))
    live = same_width(rows.where("live").select("vec_id", "vector"))
    nodes = cut_lineage(live.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    n_pivots = min(MAX_PIVOTS, 1 + nodes.count() // CELL)
    chosen = nodes.orderBy(F.xxhash64("vector"), "node").limit(n_pivots).select("vector").toArrow()["vector"]
    pivots = _unit(chosen.combine_chunks()) if len(chosen) else np.zeros((0, 0))
    placed = place_in_cells(nodes, pivots, float(np.sqrt(2 - 2 * min_cosine)))
    found = cut_lineage(join_cells(placed, min_cosine))
    parts = connected_components(found.select(F.col("node").alias("u"), F.col("other").alias("v")), found.select("node"))
    links = found.groupBy("node").agg(F.sum("links").alias("links")).join(parts, "node")
    settled = nodes.join(links, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    out = live.join(settled, "vector").select("vec_id", "n_links", "component_id").unionByName(
        rows.where("not live").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def run_near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return linked_vectors(vectors.select("vec_id", F.col("embedding").alias("vector")))
