"""The set of ISSNs used by Crossref works, and the crosswalk lookup through the map.

The known set only grows: the newest export adds unseen ISSNs and never
changes or removes a known one.  ISSNs are exact text, so ``1234-567x`` and
``1234-567X`` are different members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.operators.checks import require_unique_key
from crosswalk.operators.merge import insert_missing
from crosswalk.plans.common import open_store
from crosswalk.sources.tables import ISSN_SET_SCHEMA, Tables


def sync_crossref_issns(known: DataFrame, export: DataFrame) -> DataFrame:
    """The known set plus the export's unseen ISSNs; refuses NULL or repeated export keys."""
    require_unique_key(export, "issn", "crossref_issn_export")
    return insert_missing(known.select("issn"), export.select("issn"), "issn")


def crossref_issns_added(known: DataFrame, export: DataFrame) -> DataFrame:
    """Export ISSNs not yet known, and whether an upper-cased twin is known."""
    new = (export.where(F.col("issn").isNotNull()).select("issn").distinct()
                 .join(known.select("issn"), "issn", "left_anti"))
    upper_known = known.select(F.upper("issn").alias("u")).distinct().withColumn("__k", F.lit(True))
    return (new.join(upper_known, F.upper(new["issn"]) == upper_known["u"], "left")
               .select("issn", F.col("__k").isNotNull().alias("upper_known")))


def crossref_issns_not_in_map(known: DataFrame, export: DataFrame,
                              issn_map: DataFrame) -> DataFrame:
    """Members of the synced set that the main map lacks, with a case-variant hint."""
    synced = (known.select("issn")
              .unionByName(export.where(F.col("issn").isNotNull()).select("issn")).distinct())
    keys = issn_map.select("issn").distinct()
    missing = synced.join(keys, "issn", "left_anti")
    upper_keys = keys.select(F.upper("issn").alias("u")).distinct().withColumn("__k", F.lit(True))
    return (missing.join(upper_keys, F.upper(missing["issn"]) == upper_keys["u"], "left")
                   .select("issn", F.col("__k").isNotNull().alias("case_variant_in_map")))


def issn_journal_lookup(known: DataFrame, issn_map: DataFrame, journal: DataFrame) -> DataFrame:
    """Resolve each known ISSN to its ISSN-L and journal through the main map."""
    m = issn_map.select("issn", "issn_l")
    j = journal.select("issn_l", "title", "publisher", "issns", F.lit(True).alias("__j"))
    step = known.select("issn").join(m, "issn", "left")
    out = step.join(j, "issn_l", "left")
    return out.select("issn", "issn_l",
                      F.coalesce("__j", F.lit(False)).alias("in_journal"),
                      "title", "publisher",
                      F.coalesce(F.array_contains("issns", F.col("issn")), F.lit(False)).alias("listed"))


# -- entry points over a folder of tables -----------------------------------

def run_sync_crossref_issns(spark: SparkSession, base_dir: str,
                            out_root: str | None = None) -> DataFrame:
    """Append the export's unseen ISSNs to the known set as a new committed part.

    Known rows are never rewritten; the set is the known table plus every
    committed part, so the same export adds nothing the second time.
    """
    t = Tables(spark, base_dir)
    require_unique_key(t.crossref_issn_export, "issn", "crossref_issn_export")
    known = t.crossref_issn.select("issn")
    store = open_store(spark, out_root, "crossref")
    parts = store.read_parts("crossref_issn", ISSN_SET_SCHEMA)
    seen = known if parts is None else known.unionByName(parts)
    unseen = t.crossref_issn_export.select("issn").join(seen, "issn", "left_anti")
    run_id = store.new_run_id()
    store.commit(run_id, {"crossref_issn": store.append("crossref_issn", unseen, run_id)})
    return insert_missing(known, store.read_parts("crossref_issn", ISSN_SET_SCHEMA), "issn")


def run_crossref_issns_added(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return crossref_issns_added(t.crossref_issn, t.crossref_issn_export)


def run_crossref_issns_not_in_map(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return crossref_issns_not_in_map(t.crossref_issn, t.crossref_issn_export, t.issnl_current)


def run_issn_journal_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return issn_journal_lookup(t.crossref_issn, t.issnl_current, t.journal)
