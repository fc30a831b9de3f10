"""Feed checks and data-quality reports over all inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.functions.text import issn_problem
from crosswalk.operators.checks import duplicate_keys
from crosswalk.plans.common import CATALOG_MIN_JOURNALS, REGISTRY_MIN_LINES, SOURCE_MIN_PAIRS
from crosswalk.plans.providers import explode_source_claims, parse_catalog_records, unmerged
from crosswalk.session import fresh_folder
from crosswalk.sources.tables import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def feed_size_checks(feed: DataFrame, source_journal: DataFrame, pages: DataFrame) -> DataFrame:
    """Whether each provider feed is large enough, against the production minimums."""
    def row(df: DataFrame, feed_name: str, n, minimum: int) -> DataFrame:
        return df.agg(n.alias("n_rows")).select(
            F.lit(feed_name).alias("feed"), F.col("n_rows").cast("bigint").alias("n_rows"),
            F.lit(minimum).cast("bigint").alias("minimum"),
            (F.col("n_rows") >= minimum).alias("passed"))
    listed = F.coalesce(F.json_array_length("issns"), F.lit(0))
    return _union([
        row(feed, "registry", F.count(F.lit(1)) + 1, REGISTRY_MIN_LINES),
        row(unmerged(source_journal), "source", F.coalesce(F.sum(listed), F.lit(0)),
            SOURCE_MIN_PAIRS),
        row(parse_catalog_records(pages), "catalog", F.count(F.lit(1)), CATALOG_MIN_JOURNALS),
    ])


# Keyed inputs whose loads must reject NULL or repeated keys.
KEYED_INPUTS = [("issnl_feed", "issn"), ("issnl_manual", "issn"),
                ("journal_manual", "issn_l"), ("crossref_issn_export", "issn")]


def key_violations(feed: DataFrame, manual: DataFrame, journal_manual: DataFrame,
                   export: DataFrame) -> DataFrame:
    """Every NULL or repeated key of the keyed inputs, per table: the quarantine list."""
    return _union([
        duplicate_keys(feed, "issn", "issnl_feed"),
        duplicate_keys(manual, "issn", "issnl_manual"),
        duplicate_keys(journal_manual, "issn_l", "journal_manual"),
        duplicate_keys(export, "issn", "crossref_issn_export"),
    ])


def issn_values(t: Tables) -> DataFrame:
    """(origin, value) for every ISSN text the inputs carry."""
    def col(df, c, origin):
        return df.select(F.lit(origin).alias("origin"), F.col(c).alias("value"))
    claims = explode_source_claims(t.source_journal)
    records = parse_catalog_records(t.catalog_pages)
    return _union([
        col(t.issnl_feed, "issn", "issnl_feed.issn"),
        col(t.issnl_feed, "issn_l", "issnl_feed.issn_l"),
        col(t.inuse_pairs, "issn", "inuse_pairs.issn"),
        col(t.inuse_pairs, "issn_l", "inuse_pairs.issn_l"),
        col(t.crossref_issn_export, "issn", "crossref_issn_export.issn"),
        col(claims, "issn", "source_journal.issns"),
        records.select(F.lit("catalog_pages.issns").alias("origin"),
                       F.explode("issns").alias("value")),
    ])


def issn_format_anomalies(t: Tables) -> DataFrame:
    """Malformed ISSN texts per origin with their problem and number of occurrences."""
    v = issn_values(t).select("origin", "value", issn_problem("value").alias("problem"))
    return (v.where(F.col("problem").isNotNull())
             .groupBy("origin", "value", "problem").agg(F.count(F.lit(1)).alias("n")))


def issn_sketches(t: Tables, lg_config_k: int = 12) -> DataFrame:
    """One HyperLogLog sketch of distinct non-NULL ISSNs per source.

    Sketches (DataSketches HLL, about 1.6% relative error at lg_config_k 12)
    are small binary values that can be stored per run and merged later with
    ``hll_union_agg`` to count distinct ISSNs over any span of runs.
    """
    def sketch(df, c, origin):
        return df.agg(F.hll_sketch_agg(c, lg_config_k).alias("sketch")) \
                 .select(F.lit(origin).alias("origin"), "sketch")
    records = parse_catalog_records(t.catalog_pages)
    return _union([
        sketch(t.issnl_feed, "issn", "registry"),
        sketch(t.inuse_pairs, "issn", "inuse"),
        sketch(t.crossref_issn_export, "issn", "crossref_export"),
        sketch(explode_source_claims(t.source_journal), "issn", "source"),
        sketch(records.select(F.explode("issns").alias("issn")), "issn", "catalog"),
    ])


def approx_distinct_issns(t: Tables) -> DataFrame:
    """Estimated distinct non-NULL ISSNs per source, from the sketches."""
    return issn_sketches(t).select(
        "origin", F.hll_sketch_estimate("sketch").cast("double").alias("n_estimate"))


# -- entry points over a folder of tables -----------------------------------

def run_feed_size_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return feed_size_checks(t.issnl_feed, t.source_journal, t.catalog_pages)


def quarantine(df: DataFrame, key: str, folder: str) -> str:
    """Write the rows of ``df`` whose ``key`` is NULL or repeated to ``folder``."""
    bad = duplicate_keys(df, key, "").select("key_value")
    rows = df.join(bad, df[key].eqNullSafe(bad["key_value"]), "left_semi")
    rows.write.mode("errorifexists").parquet(folder)
    return folder


def run_key_violations(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Report every NULL or repeated key and set the offending rows aside, per table."""
    t = Tables(spark, base_dir)
    root = out_root or fresh_folder(spark, "quarantine")
    for table, key in KEYED_INPUTS:
        quarantine(getattr(t, table), key, f"{root}/{table}")
    return key_violations(t.issnl_feed, t.issnl_manual, t.journal_manual, t.crossref_issn_export)


def run_issn_format_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return issn_format_anomalies(Tables(spark, base_dir))


def run_approx_distinct_issns(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_issns(Tables(spark, base_dir))
