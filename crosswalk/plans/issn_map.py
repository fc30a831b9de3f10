"""The main ISSN -> ISSN-L map: refresh from the registry feed, manual
corrections, and integrity reports.

Precedence is manual > feed > current, and a present row wins even when its
ISSN-L is NULL (a deliberate unmapping).  Keys never disappear from the main
map.  Keys are exact text: no trimming, case folding or dash normalisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.operators.checks import DataCheckError, require_min_rows, require_unique_key
from crosswalk.operators.graph import cut_lineage
from crosswalk.operators.groups import collect_members
from crosswalk.operators.merge import apply_overrides, precedence_merge, upsert
from crosswalk.plans.common import REGISTRY_MIN_LINES, open_store
from crosswalk.session import fresh_folder
from crosswalk.sources.delimited import scan_csv, write_csv
from crosswalk.sources.tables import MAP_SCHEMA, Tables

KEY = "issn"


def upsert_feed_onto_map(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed rows overwrite or insert; keys only in ``current`` stay as they are."""
    require_unique_key(feed, KEY, "issnl_feed")
    return upsert(current.select(KEY, "issn_l"), feed.select(KEY, "issn_l"), KEY, ["issn_l"])


def apply_manual_overrides(feed: DataFrame, manual: DataFrame) -> DataFrame:
    """Manual rows replace feed rows whole (NULL included) and may add keys."""
    require_unique_key(feed, KEY, "issnl_feed")
    n_manual = require_unique_key(manual, KEY, "issnl_manual").n_rows
    return apply_overrides(feed.select(KEY, "issn_l"), manual.select(KEY, "issn_l"),
                           KEY, n_manual)


def refresh_issn_map(current: DataFrame, feed: DataFrame, manual: DataFrame,
                     min_lines: int = REGISTRY_MIN_LINES) -> DataFrame:
    """The refreshed main map: current, upserted with the feed, then the corrections.

    One shuffle: the three inputs are merged by precedence in a single
    aggregation, which is checkpointed to the shared checkpoint folder; the
    checks read it (the feed must hold
    at least ``min_lines - 1`` data rows -- the minimum counts the file's
    header line -- and feed and manual keys must be non-NULL and unique) and
    the returned map is projected from it.  Checks run eagerly, before
    anything downstream can write.
    """
    merged = precedence_merge([current.select(KEY, "issn_l"), feed.select(KEY, "issn_l"),
                               manual.select(KEY, "issn_l")], KEY, ["issn_l"])
    merged = cut_lineage(merged)
    stats = merged.agg(
        F.coalesce(F.sum("n_1"), F.lit(0)).alias("feed_rows"),
        F.count(F.when(F.col("n_1") > 1, 1)).alias("feed_repeats"),
        F.coalesce(F.sum(F.when(F.col(KEY).isNull(), F.col("n_1"))), F.lit(0)).alias("feed_nulls"),
        F.count(F.when(F.col("n_2") > 1, 1)).alias("manual_repeats"),
        F.coalesce(F.sum(F.when(F.col(KEY).isNull(), F.col("n_2"))), F.lit(0)).alias("manual_nulls"),
    ).first()
    if stats["feed_repeats"] or stats["feed_nulls"]:
        raise DataCheckError(f"issnl_feed.issn: {stats['feed_nulls']} NULL key rows and "
                             f"{stats['feed_repeats']} repeated keys; the load is refused")
    if stats["manual_repeats"] or stats["manual_nulls"]:
        raise DataCheckError(f"issnl_manual.issn: {stats['manual_nulls']} NULL key rows and "
                             f"{stats['manual_repeats']} repeated keys; the load is refused")
    require_min_rows(int(stats["feed_rows"]), min_lines - 1, "issnl_feed")
    return merged.select(KEY, "issn_l")


def map_with_provenance(current: DataFrame, feed: DataFrame, manual: DataFrame) -> DataFrame:
    """The refreshed map with the old value and where the new value came from.

    Columns: issn, in_current, old_issn_l, new_issn_l, origin ('manual',
    'feed' or 'current').
    """
    p = precedence_merge([current.select(KEY, "issn_l"), feed.select(KEY, "issn_l"),
                          manual.select(KEY, "issn_l")], KEY, ["issn_l"])
    return p.select(
        KEY,
        (F.col("n_0") > 0).alias("in_current"),
        F.col("old_0.issn_l").alias("old_issn_l"),
        F.col("issn_l").alias("new_issn_l"),
        F.element_at(F.array(F.lit("current"), F.lit("feed"), F.lit("manual")),
                     F.col("top") + 1).alias("origin"))


def map_change_report(current: DataFrame, feed: DataFrame, manual: DataFrame) -> DataFrame:
    """Every ISSN whose value the refresh adds or changes, with the kind of change."""
    require_unique_key(feed, KEY, "issnl_feed")
    require_unique_key(manual, KEY, "issnl_manual")
    p = map_with_provenance(current, feed, manual)
    changed = p.where(~F.col("in_current") |
                      ~F.col("old_issn_l").eqNullSafe(F.col("new_issn_l")))
    kind = (F.when(~F.col("in_current"), "added")
             .when(F.col("new_issn_l").isNull(), "nulled")
             .when(F.col("old_issn_l").isNull(), "filled")
             .otherwise("changed"))
    return changed.select(KEY, kind.alias("change"), "old_issn_l", "new_issn_l",
                          (F.col("origin") == "manual").alias("by_manual"))


def map_change_summary(current: DataFrame, feed: DataFrame, manual: DataFrame) -> DataFrame:
    """Counts of the refresh's changes by kind and by whether a correction caused them."""
    require_unique_key(feed, KEY, "issnl_feed")
    require_unique_key(manual, KEY, "issnl_manual")
    p = map_with_provenance(current, feed, manual)
    same = F.col("in_current") & F.col("old_issn_l").eqNullSafe(F.col("new_issn_l"))
    kind = (F.when(same, "unchanged")
             .when(~F.col("in_current"), "added")
             .when(F.col("new_issn_l").isNull(), "nulled")
             .when(F.col("old_issn_l").isNull(), "filled")
             .otherwise("changed"))
    by_manual = F.when(same, F.lit(False)).otherwise(F.col("origin") == "manual")
    return (p.groupBy(kind.alias("change"), by_manual.alias("by_manual"))
             .agg(F.count(F.lit(1)).alias("n_issns")))


def manual_override_effects(feed: DataFrame, manual: DataFrame) -> DataFrame:
    """What each manual correction does to the feed: re-point, unmap, no-op or add."""
    f = feed.select(KEY, F.col("issn_l").alias("feed_issn_l"), F.lit(True).alias("in_feed"))
    m = manual.select(KEY, F.col("issn_l").alias("manual_issn_l"))
    j = m.join(f, KEY, "left")
    effect = (F.when(F.col("in_feed").isNull(), "adds_key")
               .when(F.col("manual_issn_l").eqNullSafe(F.col("feed_issn_l")), "no_op")
               .when(F.col("manual_issn_l").isNull(), "unmaps")
               .otherwise("repoints"))
    return j.select(KEY, "manual_issn_l", "feed_issn_l", effect.alias("effect"))


def invert_map_to_members(issn_map: DataFrame) -> DataFrame:
    """One row per ISSN-L with the sorted ISSNs that point to it."""
    groups = collect_members(issn_map.where(F.col("issn_l").isNotNull()), "issn_l", KEY)
    return groups.select("issn_l", "issns", F.size("issns").alias("n_issns"))


def issnl_not_self_mapped(issn_map: DataFrame) -> DataFrame:
    """Linking ISSNs used as values that are not keys mapping to themselves."""
    used = (issn_map.where(F.col("issn_l").isNotNull())
            .groupBy("issn_l").agg(F.count(F.lit(1)).alias("n_members")))
    own = issn_map.select(F.col(KEY).alias("issn_l"), F.col("issn_l").alias("own_value"),
                          F.lit(True).alias("is_key"))
    j = used.join(own, "issn_l", "left")
    bad = F.col("is_key").isNull() | ~F.col("own_value").eqNullSafe(F.col("issn_l"))
    return j.where(bad).select("issn_l", F.coalesce("is_key", F.lit(False)).alias("is_key"),
                               "own_value", "n_members")


# -- entry points over a folder of tables -----------------------------------

def run_refresh_issn_map(spark: SparkSession, base_dir: str, out_root: str | None = None,
                         min_lines: int = REGISTRY_MIN_LINES) -> DataFrame:
    """Refresh the main map, write it as a fresh snapshot plus a CSV export, commit both.

    All checks run before the first write; on failure nothing is written.
    Returns the committed snapshot.
    """
    store = open_store(spark, out_root)
    t = Tables(spark, base_dir, store)
    new_map = refresh_issn_map(t.issnl_current, t.issnl_feed, t.issnl_manual, min_lines)
    run_id = store.new_run_id()
    path = store.write("issn_to_issnl", new_map, run_id)
    snapshot = spark.read.schema(MAP_SCHEMA).parquet(path)
    csv_path = write_csv(snapshot, f"{store.root}/exports/issn_to_issnl/{run_id}")
    store.commit(run_id, {"issn_to_issnl": path, "issn_to_issnl_csv": csv_path})
    return snapshot


def run_upsert_feed_onto_map(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return upsert_feed_onto_map(t.issnl_current, t.issnl_feed)


def run_apply_manual_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return apply_manual_overrides(t.issnl_feed, t.issnl_manual)


def run_map_change_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return map_change_report(t.issnl_current, t.issnl_feed, t.issnl_manual)


def run_map_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return map_change_summary(t.issnl_current, t.issnl_feed, t.issnl_manual)


def run_manual_override_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return manual_override_effects(t.issnl_feed, t.issnl_manual)


def run_invert_map_to_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return invert_map_to_members(Tables(spark, base_dir).issnl_current)


def run_issnl_not_self_mapped(spark: SparkSession, base_dir: str) -> DataFrame:
    return issnl_not_self_mapped(Tables(spark, base_dir).issnl_current)


def run_export_issn_map_csv(spark: SparkSession, base_dir: str,
                            out_root: str | None = None) -> DataFrame:
    """Write the main map as CSV with a header to a fresh folder and read it back."""
    current = Tables(spark, base_dir).issnl_current
    folder = f"{out_root or fresh_folder(spark, 'export')}/issn_to_issnl_csv"
    write_csv(current, folder, header=True)
    return scan_csv(spark, folder, MAP_SCHEMA, header=True, multiline=True)
