"""Journal membership: which ISSNs belong to each journal.

The in-use pairs decide which journals are inserted; the full main map then
overwrites the list of every journal it knows, in use or not, and never
inserts.  Both groupings are computed in one aggregation over the union of
the two inputs, so the pass costs one shuffle of the pairs and one of the
journal table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.operators.checks import require_unique_key
from crosswalk.operators.groups import collect_all, collect_members, sorted_list
from crosswalk.plans.common import open_store, publish
from crosswalk.sources.tables import JOURNAL_COLUMNS, Tables

KEY = "issn_l"


def refresh_journal_members(journal: DataFrame, inuse: DataFrame,
                            issn_map: DataFrame) -> DataFrame:
    """Insert in-use journals, then set lists from the in-use pairs and the full map.

    Raises before any work when ``journal`` has a NULL or repeated ISSN-L.
    Title, publisher and the stored API records never change; no row is deleted.
    """
    require_unique_key(journal, KEY, "journal")
    lists = member_lists(inuse, issn_map)
    j = journal.withColumn("__present", F.lit(True))
    joined = j.join(lists, KEY, "full")
    present = F.coalesce(F.col("__present"), F.lit(False))
    in_use = F.coalesce(F.col("in_use"), F.lit(False))
    in_map = F.coalesce(F.col("in_map"), F.lit(False))
    issns = (F.when(in_map, F.col("map_list"))
              .when(in_use, F.col("use_list"))
              .otherwise(F.col("issns")))
    out = [issns.alias("issns") if c == "issns" else F.col(c) for c in JOURNAL_COLUMNS]
    return joined.where(present | in_use).select(*out)


def member_lists(inuse: DataFrame, issn_map: DataFrame) -> DataFrame:
    """Per ISSN-L: the in-use list, the map list and which of the two exist.

    NULL ISSN-Ls are dropped from both inputs.  Lists keep repeated rows and
    NULL ISSNs (each ISSN is wrapped in a struct, which ``collect_list`` keeps
    even when the ISSN is NULL), sorted with NULLs last.
    """
    pairs = (inuse.where(F.col(KEY).isNotNull()).select(KEY, "issn", F.lit(True).alias("use"))
             .unionByName(issn_map.where(F.col(KEY).isNotNull())
                          .select(KEY, "issn", F.lit(False).alias("use"))))
    tagged = F.struct(F.col("issn").alias("m"))
    use_items = F.collect_list(F.when(F.col("use"), tagged))
    map_items = F.collect_list(F.when(~F.col("use"), tagged))
    agg = pairs.groupBy(KEY).agg(
        use_items.alias("u"), map_items.alias("p"),
        F.max(F.col("use").cast("int")).alias("nu"),
        F.max((~F.col("use")).cast("int")).alias("np"))
    return agg.select(
        KEY,
        sorted_list(F.transform("u", lambda e: e["m"])).alias("use_list"),
        sorted_list(F.transform("p", lambda e: e["m"])).alias("map_list"),
        (F.col("nu") == 1).alias("in_use"),
        (F.col("np") == 1).alias("in_map"))


def inuse_member_groups(inuse: DataFrame) -> DataFrame:
    """Candidate journal lists as the first membership pass sees them."""
    kept = inuse.where(F.col(KEY).isNotNull())
    return kept.groupBy(KEY).agg(
        sorted_list(collect_all(F.col("issn"))).alias("issns"),
        F.count(F.lit(1)).alias("n_rows"))


def inuse_journals_unknown_to_map(journal: DataFrame, inuse: DataFrame,
                                  issn_map: DataFrame) -> DataFrame:
    """In-use ISSN-Ls the full map never refreshes, so their lists keep the in-use form."""
    groups = inuse_member_groups(inuse)
    map_values = issn_map.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    unknown = groups.join(map_values, KEY, "left_anti")
    known = journal.select(KEY, F.lit(True).alias("__j"))
    return (unknown.join(known, KEY, "left")
                   .select(KEY, F.col("__j").isNull().alias("new_journal"), "issns"))


def unmapped_inuse_issns(inuse: DataFrame, issn_map: DataFrame) -> DataFrame:
    """Distinct in-use pairs whose ISSN-L is NULL or unknown to the main map."""
    pairs = inuse.groupBy("issn", KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    values = (issn_map.where(F.col(KEY).isNotNull()).select(F.col(KEY).alias("v")).distinct()
              .withColumn("__known", F.lit(True)))
    keys = issn_map.select(F.col("issn").alias("k")).distinct().withColumn("__key", F.lit(True))
    # a NULL looks itself up under its ISSN, only to spread such rows: whether it is found is never asked
    j = (pairs.join(values, F.coalesce(pairs[KEY], pairs["issn"]) == values["v"], "left")
              .join(keys, pairs["issn"] == keys["k"], "left"))
    reason = F.when(F.col(KEY).isNull(), "null_issn_l").otherwise("unknown_issn_l")
    return (j.where(F.col(KEY).isNull() | F.col("__known").isNull())
             .select("issn", KEY, reason.alias("reason"), "n_rows",
                     F.col("__key").isNotNull().alias("issn_in_map")))


def journal_list_size_distribution(journal: DataFrame) -> DataFrame:
    """How many journals list each number of ISSNs; NULL lists form their own row."""
    n = F.size("issns")
    sized = journal.select(
        F.when(F.col("issns").isNull(), F.lit(None)).otherwise(n).cast("int").alias("n_issns"),
        (F.size(F.array_distinct("issns")) < n).alias("rep"))
    return sized.groupBy("n_issns").agg(
        F.count(F.lit(1)).alias("n_journals"),
        F.count(F.when(F.col("rep"), F.lit(1))).alias("with_repeats"))


def journal_lists_vs_map(journal: DataFrame, issn_map: DataFrame) -> DataFrame:
    """Journals whose stored list differs (as a multiset) from the map's list."""
    lists = invert_lists(issn_map)
    j = journal.select(KEY, "issns").join(lists, KEY, "inner")
    differs = (F.col("issns").isNull() |
               ~F.array_sort("issns").eqNullSafe(F.col("map_list")))
    stored = F.coalesce(F.col("issns"), F.array().cast("array<string>"))
    return j.where(differs).select(
        KEY,
        F.array_sort(F.array_except("map_list", stored)).alias("added"),
        F.array_sort(F.array_except(stored, "map_list")).alias("removed"))


def invert_lists(issn_map: DataFrame) -> DataFrame:
    return collect_members(issn_map.where(F.col(KEY).isNotNull()), KEY, "issn", "map_list")


def issns_in_several_journals(journal: DataFrame) -> DataFrame:
    """ISSNs listed under two or more journals; repeats inside one list count once."""
    listed = (journal.select(KEY, F.explode(F.array_distinct("issns")).alias("issn"))
              .where(F.col("issn").isNotNull()))
    g = listed.groupBy("issn").agg(F.count(F.lit(1)).alias("n_journals"),
                                   F.array_sort(F.collect_list(KEY)).alias("journals"))
    return g.where(F.col("n_journals") >= 2).select("issn", "n_journals", "journals")


# -- entry points over a folder of tables -----------------------------------

def run_refresh_journal_members(spark: SparkSession, base_dir: str,
                                out_root: str | None = None) -> DataFrame:
    """Refresh membership and write the new journal table as a fresh snapshot."""
    store = open_store(spark, out_root)
    t = Tables(spark, base_dir, store)
    new = refresh_journal_members(t.journal, t.inuse_pairs, t.issnl_current)
    return publish(store, {"journal": new})["journal"]


def run_inuse_member_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return inuse_member_groups(Tables(spark, base_dir).inuse_pairs)


def run_inuse_journals_unknown_to_map(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return inuse_journals_unknown_to_map(t.journal, t.inuse_pairs, t.issnl_current)


def run_unmapped_inuse_issns(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return unmapped_inuse_issns(t.inuse_pairs, t.issnl_current)


def run_journal_list_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return journal_list_size_distribution(Tables(spark, base_dir).journal)


def run_journal_lists_vs_map(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return journal_lists_vs_map(t.journal, t.issnl_current)


def run_issns_in_several_journals(spark: SparkSession, base_dir: str) -> DataFrame:
    return issns_in_several_journals(Tables(spark, base_dir).journal)
