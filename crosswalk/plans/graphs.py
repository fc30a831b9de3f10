"""Linked-identifier analyses: clusters of ISSNs and chains of pointers.

* Clusters join every ISSN that any source links: the main map, both
  provider maps and the journals' lists.  A cluster's id is its smallest ISSN.
* Chains follow pointers the registry should have flattened: main-map
  values that map elsewhere, and merge pointers of the second database.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.operators.graph import connected_components, cut_lineage, walk_to_end
from crosswalk.operators.groups import resolve_claims
from crosswalk.plans.providers import catalog_claims, explode_source_claims, parse_catalog_records
from crosswalk.sources.tables import Tables


def issn_pairs(main: DataFrame, source_map: DataFrame, catalog_map: DataFrame,
               journal: DataFrame) -> DataFrame:
    """Every (u, v) ISSN pair some source states, NULLs included.

    Map rows give (issn, issn_l); journal rows give (member, issn_l) for each
    listed ISSN and (issn_l, NULL) so that journals without members are nodes.
    """
    pairs = [m.select(F.col("issn").alias("u"), F.col("issn_l").alias("v"))
             for m in (main, source_map, catalog_map)]
    pairs.append(journal.select(F.explode("issns").alias("u"), F.col("issn_l").alias("v")))
    pairs.append(journal.select(F.col("issn_l").alias("u"), F.lit(None).cast("string").alias("v")))
    return reduce(DataFrame.unionByName, pairs)


def issn_links(main: DataFrame, source_map: DataFrame, catalog_map: DataFrame,
               journal: DataFrame) -> DataFrame:
    """Edges (u, v) between ISSNs that some source links."""
    return issn_pairs(main, source_map, catalog_map, journal).where(
        F.col("u").isNotNull() & F.col("v").isNotNull())


def issn_clusters(main: DataFrame, source_map: DataFrame, catalog_map: DataFrame,
                  journal: DataFrame) -> DataFrame:
    """Every ISSN with its cluster id (smallest member) and cluster size.

    The pairs of all sources are gathered once (and checkpointed); edges and
    the node list both come from them.
    """
    pairs = cut_lineage(issn_pairs(main, source_map, catalog_map, journal))
    edges = pairs.where(F.col("u").isNotNull() & F.col("v").isNotNull())
    nodes = (pairs.select(F.col("u").alias("node"))
             .unionByName(pairs.select(F.col("v").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    labels = connected_components(edges, nodes)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "component")
                  .select(F.col("node").alias("issn"), F.col("component").alias("cluster_id"),
                          "cluster_size"))


def cluster_conflicts(clusters: DataFrame, main: DataFrame, journal: DataFrame) -> DataFrame:
    """Clusters whose members the main map assigns to two or more linking ISSNs."""
    values = (main.where(F.col("issn_l").isNotNull()).join(clusters, "issn")
                  .groupBy("cluster_id")
                  .agg(F.array_sort(F.collect_set("issn_l")).alias("issn_ls"),
                       F.first("cluster_size").alias("n_issns")))
    conflicted = values.where(F.size("issn_ls") >= 2)
    n_journals = (journal.select(F.col("issn_l").alias("issn"))
                  .join(clusters, "issn").groupBy("cluster_id")
                  .agg(F.count(F.lit(1)).alias("n_journals")))
    return (conflicted.join(n_journals, "cluster_id", "left")
                      .select("cluster_id", "issn_ls", "n_issns",
                              F.coalesce("n_journals", F.lit(0)).cast("bigint").alias("n_journals")))


def merge_chain_targets(source_journal: DataFrame) -> DataFrame:
    """Follow merge pointers to the surviving record: resolved, dangling or cycle."""
    recs = source_journal.select("journal_id", "merge_into_id")
    links = recs.where(F.col("merge_into_id").isNotNull()).select(
        F.col("journal_id").alias("node"), F.col("merge_into_id").alias("nxt"))
    walked = walk_to_end(links)
    exists = recs.select(F.col("journal_id").alias("end"), F.lit(True).alias("__exists"))
    w = walked.join(exists, "end", "left")
    status = (F.when(F.col("steps").isNull(), "cycle")
               .when(F.col("__exists").isNotNull(), "resolved").otherwise("dangling"))
    return w.select(F.col("node").alias("journal_id"),
                    F.when(F.col("__exists").isNotNull(), F.col("end")).cast("bigint").alias("final_id"),
                    F.col("steps").cast("int").alias("hops"), status.alias("status"))


def issnl_chain_roots(issn_map: DataFrame) -> DataFrame:
    """Chains in the main map: where an ISSN ends when its value is followed repeatedly.

    A key whose value maps to itself, is NULL, or is not a key ends a walk.
    Rows are the keys whose value is another key that maps elsewhere.
    """
    m = issn_map.select(F.col("issn").alias("node"), F.col("issn_l").alias("nxt"))
    links = m.where(F.col("nxt").isNotNull() & (F.col("nxt") != F.col("node")))
    walked = walk_to_end(links)
    own = m.select(F.col("node").alias("v"), F.col("nxt").alias("v_next"))
    starts = (m.where(F.col("nxt").isNotNull() & (F.col("nxt") != F.col("node")))
               .join(own, F.col("nxt") == F.col("v"))
               .where(~F.col("v_next").eqNullSafe(F.col("v")))
               .select("node"))
    w = starts.join(walked, "node")
    ends = m.select(F.col("node").alias("end"), F.col("nxt").alias("end_next"),
                    F.lit(True).alias("__key"))
    w = w.join(ends, "end", "left")
    cycle_steps = _cycle_steps(links, walked)
    w = w.join(cycle_steps, "node", "left")
    status = (F.when(F.col("steps").isNull(), "cycle")
               .when(F.col("__key").isNull(), "open")
               .when(F.col("end_next").isNull(), "null")
               .otherwise("root"))
    return w.select(F.col("node").alias("issn"),
                    F.when(status == "root", F.col("end")).alias("root"),
                    F.coalesce("steps", "cycle_steps").cast("int").alias("steps"),
                    status.alias("status"))


def _cycle_steps(links: DataFrame, walked: DataFrame) -> DataFrame:
    """For walks that loop: steps until a node repeats (tail length + cycle length)."""
    looping = walked.where(F.col("steps").isNull()).select("node", "cycle")
    if looping.limit(1).count() == 0:
        return looping.select("node", F.lit(None).cast("long").alias("cycle_steps"))
    # walks that went on long enough stand on every node of their cycles
    on_cycle = cut_lineage(looping.select(F.col("cycle").alias("node")).distinct())
    labels = connected_components(
        links.join(on_cycle.select(F.col("node")), "node", "left_semi")
             .select(F.col("node").alias("u"), F.col("nxt").alias("v")),
        on_cycle)
    lengths = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cycle_len"))
    entry_links = links.join(on_cycle, "node", "left_anti")
    tails = walk_to_end(entry_links.join(looping, "node", "left_semi"))
    entry = (looping.join(tails, "node", "left")
                    .select("node", F.coalesce("end", "node").alias("entry"),
                            F.coalesce("steps", F.lit(0)).alias("tail")))
    return (entry.join(labels.withColumnRenamed("node", "entry"), "entry")
                 .join(lengths, "component")
                 .select("node", (F.col("tail") + F.col("cycle_len")).alias("cycle_steps")))


# -- entry points over a folder of tables -----------------------------------

def _maps(t: Tables):
    source_map = resolve_claims(explode_source_claims(t.source_journal), "issn",
                                ["issn_l", "journal_id"])
    catalog_map = resolve_claims(catalog_claims(parse_catalog_records(t.catalog_pages)), "issn",
                                 ["issn_l", "catalog_id"])
    return t.issnl_current, source_map, catalog_map


def run_issn_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return issn_clusters(*_maps(t), t.journal)


def run_cluster_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    clusters = issn_clusters(*_maps(t), t.journal)
    return cluster_conflicts(clusters, t.issnl_current, t.journal)


def run_merge_chain_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_chain_targets(Tables(spark, base_dir).source_journal)


def run_issnl_chain_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    return issnl_chain_roots(Tables(spark, base_dir).issnl_current)
