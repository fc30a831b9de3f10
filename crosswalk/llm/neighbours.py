"""Approximate nearest neighbours by cosine, through an NN-descent graph.

Equal vectors are one node.  A first graph comes from exact neighbours inside
small blocks of vectors that lie close on random lines.  NN-descent then
improves it: every node introduces its neighbours, and those that hold it as a
neighbour, to each other, and each keeps the best it has met, until hardly any
link changes.  A query walks the graph greedily from a start node: the
neighbours of the best nodes found so far are scored until none is better.

Vectors that are NULL, zero, or hold NULL or non-finite parts take no part.
Equal scores go to the smaller id.  A shorter vector counts as filled up with
zeros.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crosswalk.llm.vectors import all_finite, matrix, same_width
from crosswalk.operators.graph import cut_lineage

DEGREE = 20         # neighbours a node keeps
RETURNED = 20       # of those that hold it as a neighbour, the closest take part in a descent
BLOCK = 256
LINES = 4
SETTLED = 0.15      # descents end when fewer of the links are new
BEAM = 120          # nodes a walk keeps


def _cosine(a: pa.Array, b: pa.Array) -> pa.Array:
    x, y = matrix(a), matrix(b)
    return pa.array(np.einsum("ij,ij->i", x, y) / np.sqrt(np.einsum("ij,ij->i", x, x) * np.einsum("ij,ij->i", y, y)))


def cosine(a: str, b: str) -> Column:
    """Cosine of two vector columns in double precision."""
    return F.arrow_udf(_cosine, "double")(F.col(a), F.col(b))


def usable(vector: Column) -> Column:
    """Vectors that have a direction."""
    return all_finite(vector) & F.exists(vector, lambda x: x != 0)


def _closest(links: DataFrame, keep: int, of: str = "node") -> DataFrame:
    """The ``keep`` closest distinct neighbours of each node."""
    order = Window.partitionBy(of).orderBy(F.desc("score"), "other")
    return (links.groupBy(of, "other").agg(F.max("score").alias("score"))
            .withColumn("__n", F.row_number().over(order)).where(F.col("__n") <= keep).drop("__n"))


def _within(nodes: np.ndarray, vectors: np.ndarray, keep: int) -> pa.RecordBatch:
    """Each node's closest others within one small set."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    keep = min(keep, len(nodes) - 1)
    best = np.argpartition(-near, keep - 1, axis=1)[:, :keep] if keep else np.zeros((len(nodes), 0), int)
    rows = np.repeat(np.arange(len(nodes)), keep)
    return pa.RecordBatch.from_pydict({"node": nodes[rows], "other": nodes[best.ravel()], "score": near[rows, best.ravel()]})


_LINK = "node long, other long, score double"


def _first_graph(vectors: DataFrame, line: int, parts: int) -> DataFrame:
    """Neighbours inside blocks of vectors that follow one another along a random line."""
    def place(column: pa.Array) -> pa.Array:
        x = matrix(column)
        lines = np.random.default_rng(line).normal(size=(x.shape[1], 9))
        side = x @ lines / np.linalg.norm(x, axis=1, keepdims=True)
        code = ((side[:, :8] > 0) * 2.0 ** np.arange(8)).sum(1)
        return pa.array(code * 1000 + side[:, 8])

    def blocks(batches):
        for batch in batches:
            nodes, x = batch.column(0).to_numpy(), matrix(batch.column(1))
            for i in range(0, len(nodes), BLOCK):
                yield _within(nodes[i:i + BLOCK], x[i:i + BLOCK], DEGREE)
    placed = vectors.withColumn("place", F.arrow_udf(place, "double")("vector"))
    return placed.repartitionByRange(parts, "place").sortWithinPartitions("place").select("node", "vector").mapInArrow(blocks, _LINK)


def build_graph(vectors: DataFrame) -> DataFrame:
    """The neighbour graph (node, other, score) of (node, vector), distinct vectors."""
    parts = 1 + vectors.count() // (32 * BLOCK)  # full blocks, whatever the session's settings
    first = _first_graph(vectors, 0, parts)
    for line in range(1, LINES):
        first = first.unionByName(_first_graph(vectors, line, parts))
    graph = cut_lineage(_closest(first, DEGREE).withColumn("fresh", F.lit(True)))

    def introduce(batches):
        for batch in batches:
            for met in batch.column(0):
                row = met.values
                if len(row) > 1:
                    yield _within(row.field("node").to_numpy(), matrix(row.field("vector")), 6)
    while True:
        # a hub shows up in many lists: the closest RETURNED of those that hold it suffice
        turned = graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "score", "fresh")
        order = Window.partitionBy("node").orderBy(F.desc("score"), "other")
        back = turned.withColumn("n", F.row_number().over(order)).where(F.col("n") <= RETURNED).drop("n")
        ends = graph.unionByName(back).groupBy("node", "other").agg(F.max("fresh").alias("fresh"))
        # nodes whose neighbours have all met before have nobody to introduce
        ends = ends.join(ends.where("fresh").select("node").distinct(), "node", "left_semi").select("node", "other")
        met = (ends.join(vectors.withColumnRenamed("node", "other"), "other").groupBy("node")
               .agg(F.collect_list(F.struct(F.col("other").alias("node"), "vector")).alias("met")))
        found = graph.select("node", "other", "score").unionByName(met.select("met").mapInArrow(introduce, _LINK))
        known = graph.select("node", "other", F.lit(False).alias("known"))
        graph = cut_lineage(_closest(found, DEGREE).join(known, ["node", "other"], "left")
                            .select("node", "other", "score", F.col("known").isNull().alias("fresh")))
        share = graph.agg(F.avg(F.col("fresh").cast("int"))).first()[0] or 0
        if share <= SETTLED:
            return graph.drop("fresh")


def search_graph(graph: DataFrame, vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Walk from each query's ``start``: queries (query_id, query, start) to (query_id, other, score).

    A walk goes on from the best nodes it has met and ends when none of them leads to a better one.
    """
    def scored(pairs: DataFrame) -> DataFrame:
        return (pairs.join(vectors.withColumnRenamed("node", "other"), "other").join(queries.select("query_id", "query"), "query_id")
                .select("query_id", "other", cosine("query", "vector").alias("score")))
    both_ways = cut_lineage(graph.select("node", F.col("other").alias("next")).unionByName(
        graph.select(F.col("other").alias("node"), F.col("node").alias("next"))).distinct())
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "other")
    beam = cut_lineage(scored(queries.select("query_id", F.col("start").alias("other"))).withColumn("open", F.lit(True)))
    while not beam.where("open").isEmpty():
        reached = (beam.where("open").join(both_ways.withColumnRenamed("node", "other"), "other")
                   .select("query_id", F.col("next").alias("other")).distinct())
        fresh = scored(reached.join(beam, ["query_id", "other"], "left_anti")).withColumn("open", F.lit(True))
        both = beam.withColumn("open", F.lit(False)).unionByName(fresh)
        beam = cut_lineage(both.withColumn("n", F.row_number().over(order)).where(F.col("n") <= BEAM).drop("n"))
    return beam.drop("open")


def nearest(df: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows of (vec_id, vector) for the rows that ``queries`` selects."""
    rows = same_width(df.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).select("vec_id", "vector"))
    same = Window.partitionBy("vector").orderBy("vec_id")
    # k copies besides the query's own fill every answer, so no later copy is ever returned
    copies = cut_lineage(rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
                         .withColumn("node", F.min("vec_id").over(Window.partitionBy("vector"))))
    vectors = cut_lineage(copies.where("n = 1").select("node", "vector"))
    asked = (rows.where(queries).join(vectors, "vector")
             .select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("node").alias("start")))
    asked = cut_lineage(asked)
    found = search_graph(build_graph(vectors), vectors, asked)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.join(copies.select(F.col("node").alias("other"), "vec_id"), "other").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("vec_id") % 50 == 0)
