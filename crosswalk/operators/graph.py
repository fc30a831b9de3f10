"""Graph operators on DataFrames: connected components and pointer walks.

Both are iterative: every round is one or two shuffles, and the round's
result is cut from its lineage with ``DataFrame.checkpoint()`` (reliable
checkpoints in the shared ``spark.checkpoint.dir``), so plans stay small and a
lost executor recomputes at most one round.  Only a row count per round
reaches the driver.

Connected components use the large-star / small-star alternation of Kiveris
et al., "Connected Components in MapReduce and Beyond" (SoCC 2014), which
needs O(log^2 n) rounds whatever the graph's diameter.  A hub node does not
overload one task: its minimum is a partial aggregate and its edges are joined
to that one value.  The minima are written first, because AQE splits a hot key
only in a join whose sides are not aggregates on that key.

Pointer walks use pointer doubling: after round r every node knows where
2**r steps lead, so a chain of length L resolves in log2(L) rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswalk.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)  # fail early with a clear message when unset
    return df.checkpoint(eager=True)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = cut_lineage(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    return (both.join(low, "u").where(F.col("v") > F.col("u"))
                .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    directed = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = cut_lineage(directed.groupBy("u").agg(F.min("v").alias("m")))
    out = (directed.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
           .unionByName(low.select("u", F.col("m").alias("v"))))
    return out.where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node points to one centre and no centre points anywhere.

    One aggregation over the edges seen from both ends: a node is a problem
    when it has two outgoing edges, or has both outgoing and incoming ones.
    """
    ends = (edges.select("u", F.lit(1).alias("out"), F.lit(0).alias("inc"))
            .unionByName(edges.select(F.col("v").alias("u"), F.lit(0).alias("out"),
                                      F.lit(1).alias("inc"))))
    per_node = ends.groupBy("u").agg(F.sum("out").alias("o"), F.max("inc").alias("i"))
    bad = per_node.where((F.col("o") > 1) | ((F.col("o") > 0) & (F.col("i") > 0)))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``edges`` has columns (u, v); ``nodes`` has column node (nodes without
    edges are their own component).  NULL endpoints are ignored.  Returns
    (node, component).
    """
    e = (edges.where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
              .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    e = cut_lineage(e)
    while not _is_star_forest(e):
        e = cut_lineage(_small_star(_large_star(e)))
    labels = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    all_nodes = (nodes.where(F.col("node").isNotNull()).select("node")
                 .unionByName(e.select(F.col("u").alias("node")))
                 .unionByName(e.select(F.col("v").alias("node"))).distinct())
    return (all_nodes.join(labels, "node", "left")
                     .select("node", F.coalesce("component", "node").alias("component")))


def walk_to_end(links: DataFrame) -> DataFrame:
    """Follow ``links`` (node -> nxt, one row per node) from every linked node.

    A node without a ``links`` row ends a walk.  Returns (node, end, steps,
    cycle): the node where the walk ends and the number of links followed.  A
    walk that never ends has NULL in both, and in ``cycle`` a node of the cycle
    it runs into; together such walks name every node of their cycles.
    """
    jump = cut_lineage(links.where(F.col("node").isNotNull())
                     .select("node", "nxt", F.lit(1).cast("long").alias("d")))
    n_links = jump.count()
    rounds = 0
    while True:
        open_walks = jump.join(jump.select(F.col("node").alias("nxt")), "nxt", "left_semi")
        if open_walks.limit(1).count() == 0:
            break
        if 2 ** rounds > n_links:
            break
        nxt = jump.select(F.col("node").alias("nxt"), F.col("nxt").alias("nxt2"), F.col("d").alias("d2"))
        joined = jump.join(nxt, "nxt", "left")
        jump = cut_lineage(joined.select(
            "node",
            F.coalesce("nxt2", "nxt").alias("nxt"),
            (F.col("d") + F.coalesce("d2", F.lit(0))).alias("d")))
        rounds += 1
    linked = jump.select(F.col("node").alias("nxt"), F.lit(True).alias("__open"))
    out = jump.join(linked, "nxt", "left")
    looping = F.col("__open").isNotNull()
    return out.select("node",
                      F.when(looping, F.lit(None)).otherwise(F.col("nxt")).alias("end"),
                      F.when(looping, F.lit(None)).otherwise(F.col("d")).alias("steps"),
                      F.when(looping, F.col("nxt")).alias("cycle"))
