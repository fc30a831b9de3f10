"""Provider maps: the second bibliographic database and the journal catalog API.

Each provider sync rebuilds the provider's ISSN -> ISSN-L map from scratch:
records become claims (one per listed ISSN), competing claims on an ISSN are
settled by taking the maximum ISSN-L and the maximum record id
independently, and the map replaces the previous one whole.  The map is then
regrouped per ISSN-L and upserted into the journal table.  Map and journal
are committed together.

Also here: cross-provider comparisons (agreement per ISSN, conflicting lists
per journal, journals no map refreshes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosswalk.functions.json import json_strings
from crosswalk.operators.checks import DataCheckError, require_min_rows, require_unique_key
from crosswalk.operators.graph import cut_lineage
from crosswalk.operators.groups import collect_members, resolve_claims
from crosswalk.operators.merge import broadcast_if_small, upsert
from crosswalk.plans.common import (CATALOG_MIN_JOURNALS, REGISTRY_MIN_LINES, SOURCE_MIN_PAIRS, open_store,
                                    publish, run_jobs)
from crosswalk.plans.issn_map import refresh_issn_map
from crosswalk.session import fresh_folder
from crosswalk.sources.delimited import scan_csv, write_csv
from crosswalk.sources.json_pages import page_records
from crosswalk.sources.tables import SCHEMAS, Tables, table_path

CLAIM_SCHEMA = T.StructType([T.StructField("issn", T.StringType()),
                             T.StructField("issn_l", T.StringType()),
                             T.StructField("journal_id", T.LongType())])

# Names of the provider maps in a snapshot store.
SOURCE_MAP = "source_issn_to_issnl"
CATALOG_MAP = "catalog_issn_to_issnl"


# -- the second database -----------------------------------------------------

def unmerged(source_journal: DataFrame) -> DataFrame:
    """Records not merged into another; merge pointers are not followed."""
    return source_journal.where(F.col("merge_into_id").isNull())


def explode_source_claims(source_journal: DataFrame) -> DataFrame:
    """One claim (issn, issn_l, journal_id) per ISSN listed by an unmerged record.

    ``issns`` is JSON text; invalid JSON fails the job.  The record's own
    ``issn`` column is the claimed ISSN-L, never the listed element.
    """
    listed = json_strings("issns")
    return unmerged(source_journal).select(
        F.explode(listed).alias("issn"), F.col("issn").alias("issn_l"), "journal_id")


def sync_source_map(source_journal: DataFrame, min_pairs: int = SOURCE_MIN_PAIRS) -> DataFrame:
    """The rebuilt provider map (issn, issn_l, journal_id); refuses a truncated export."""
    claims = explode_source_claims(source_journal)
    require_min_rows(claims.count(), min_pairs, "source_journal claims")
    return resolve_claims(claims, "issn", ["issn_l", "journal_id"])


def journals_from_map(journal: DataFrame, provider_map: DataFrame, what: str) -> DataFrame:
    """Upsert the provider map's per-ISSN-L lists into ``journal``.

    Raises when a group's ISSN-L is NULL or ``journal`` repeats a key.
    """
    require_unique_key(journal, "issn_l", "journal")
    groups = collect_members(provider_map, "issn_l", "issn")
    if groups.where(F.col("issn_l").isNull()).limit(1).count():
        raise DataCheckError(f"{what}: a group with NULL issn_l would reach the journal upsert")
    return upsert(journal, groups, "issn_l", ["issns"])


def sync_source_journals(journal: DataFrame, source_journal: DataFrame,
                         min_pairs: int = SOURCE_MIN_PAIRS) -> DataFrame:
    return journals_from_map(journal, sync_source_map(source_journal, min_pairs), "source map")


def contested_source_issns(source_journal: DataFrame) -> DataFrame:
    """ISSNs claimed by several records, and whether the independent maxima split."""
    claims = explode_source_claims(source_journal)
    g = (claims.groupBy("issn").agg(
            F.count_distinct("journal_id").alias("n_records"),
            F.count_distinct("issn_l").alias("n_issn_l"),
            F.max("issn_l").alias("max_issn_l"),
            F.max("journal_id").alias("max_journal_id"))
         .where(F.col("n_records") >= 2))
    both = (claims.join(g.select("issn", "max_issn_l", "max_journal_id"), "issn")
                  .groupBy("issn").agg(F.max(
                      (F.col("issn_l").eqNullSafe(F.col("max_issn_l")) &
                       F.col("journal_id").eqNullSafe(F.col("max_journal_id"))).cast("int"))
                      .alias("whole")))
    return g.join(both, "issn").select("issn", "n_records", "n_issn_l", "max_issn_l",
                                       "max_journal_id", (F.col("whole") == 0).alias("split"))


def merged_source_records(source_journal: DataFrame) -> DataFrame:
    """Merged records, their targets, and the ISSNs the sync loses through the merge."""
    merged = source_journal.where(F.col("merge_into_id").isNotNull())
    targets = source_journal.select(F.col("journal_id").alias("merge_into_id"),
                                    F.lit(True).alias("t_exists"),
                                    F.col("merge_into_id").isNotNull().alias("t_merged"))
    base = merged.select("journal_id", "merge_into_id").join(targets, "merge_into_id", "left")
    listed = json_strings("issns")
    elements = merged.select("journal_id", F.explode(listed).alias("issn"))
    kept = explode_source_claims(source_journal).select("issn").distinct()
    lost = (elements.join(kept, "issn", "left_anti")
                    .groupBy("journal_id")
                    .agg(F.array_sort(F.collect_set("issn")).alias("lost")))
    out = base.join(lost, "journal_id", "left")
    return out.select("journal_id", "merge_into_id",
                      F.coalesce("t_exists", F.lit(False)).alias("target_exists"),
                      F.coalesce("t_merged", F.lit(False)).alias("target_merged"),
                      F.coalesce("lost", F.array().cast("array<string>")).alias("lost_issns"))


# -- the catalog API ---------------------------------------------------------

def parse_catalog_records(pages: DataFrame) -> DataFrame:
    """One typed record (page_no, catalog_id, issn_l, issns) per record served."""
    return page_records(pages, keep=["page_no"])


def catalog_claims(records: DataFrame) -> DataFrame:
    return records.select(F.explode("issns").alias("issn"), "issn_l", "catalog_id")


def sync_catalog_map(pages: DataFrame, min_journals: int = CATALOG_MIN_JOURNALS) -> DataFrame:
    """The rebuilt catalog map (issn, issn_l, catalog_id); refuses a truncated crawl."""
    records = parse_catalog_records(pages)
    require_min_rows(records.count(), min_journals, "catalog records")
    return resolve_claims(catalog_claims(records), "issn", ["issn_l", "catalog_id"])


def sync_catalog_journals(journal: DataFrame, pages: DataFrame,
                          min_journals: int = CATALOG_MIN_JOURNALS) -> DataFrame:
    return journals_from_map(journal, sync_catalog_map(pages, min_journals), "catalog map")


def catalog_repeated_records(pages: DataFrame) -> DataFrame:
    """Record ids served more than once during the crawl."""
    rec = parse_catalog_records(pages).where(F.col("catalog_id").isNotNull())
    g = rec.groupBy("catalog_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_set("page_no")).alias("pages"),
        F.count_distinct(F.struct("issn_l", "issns")).alias("variants"))
    return g.where(F.col("n") >= 2).select("catalog_id", "n", "pages",
                                           (F.col("variants") == 1).alias("identical"))


# -- comparisons across maps -------------------------------------------------

def _tagged_maps(main: DataFrame, source_map: DataFrame, catalog_map: DataFrame) -> DataFrame:
    return (main.select("issn", "issn_l", F.lit("main").alias("m"))
            .unionByName(source_map.select("issn", "issn_l", F.lit("source").alias("m")))
            .unionByName(catalog_map.select("issn", "issn_l", F.lit("catalog").alias("m"))))


def provider_map_agreement(main: DataFrame, source_map: DataFrame,
                           catalog_map: DataFrame) -> DataFrame:
    t = _tagged_maps(main, source_map, catalog_map)
    val = {m: F.max(F.when(F.col("m") == m, F.struct(F.col("issn_l").alias("v"))))
           for m in ("main", "source", "catalog")}
    g = t.groupBy("issn").agg(
        *[v.alias(m) for m, v in val.items()],
        F.count(F.lit(1)).alias("n_maps"),
        F.count("issn_l").alias("n_values"),
        F.min("issn_l").alias("lo"), F.max("issn_l").alias("hi"))
    agree = (F.col("n_values") >= 2) & (F.col("lo") == F.col("hi"))
    return g.select("issn", F.col("main.v").alias("main_issn_l"),
                    F.col("source.v").alias("source_issn_l"),
                    F.col("catalog.v").alias("catalog_issn_l"),
                    F.col("n_maps").cast("int").alias("n_maps"),
                    F.coalesce(agree, F.lit(False)).alias("agree"),
                    F.col("main").isNotNull().alias("in_main"),
                    F.col("source").isNotNull().alias("in_source"),
                    F.col("catalog").isNotNull().alias("in_catalog"))


def provider_disagreement_summary(agreement: DataFrame) -> DataFrame:
    return (agreement.groupBy("in_main", "in_source", "in_catalog", "agree")
                     .agg(F.count(F.lit(1)).alias("n_issns")))


def provider_list_conflicts(main: DataFrame, source_map: DataFrame,
                            catalog_map: DataFrame) -> DataFrame:
    t = _tagged_maps(main, source_map, catalog_map).where(F.col("issn_l").isNotNull())
    lists = {}
    for m in ("main", "source", "catalog"):
        members = F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("m") == m, F.col("issn")))))
        lists[m] = F.when(F.max((F.col("m") == m).cast("int")) == 1, members)
    g = t.groupBy("issn_l").agg(*[v.alias(f"{m}_list") for m, v in lists.items()])
    present = F.filter(F.array("main_list", "source_list", "catalog_list"), lambda x: x.isNotNull())
    g = g.select("*", F.size(present).alias("n_lists"),
                 F.size(F.array_distinct(present)).cast("int").alias("n_distinct"))
    return (g.where((F.col("n_lists") >= 2) & (F.col("n_distinct") >= 2))
             .select("issn_l", "main_list", "source_list", "catalog_list", "n_distinct"))


def stale_journal_lists(journal: DataFrame, main: DataFrame, source_map: DataFrame,
                        catalog_map: DataFrame) -> DataFrame:
    values = (_tagged_maps(main, source_map, catalog_map).where(F.col("issn_l").isNotNull())
              .select("issn_l").distinct())
    return (journal.join(values, "issn_l", "left_anti")
                   .select("issn_l", F.array_size("issns").cast("int").alias("n_issns")))


def settle_maps(main: DataFrame, source_map: DataFrame, catalog_map: DataFrame, manual: DataFrame) -> DataFrame:
    """One map from three: a manual correction, else the ISSN-L that most maps give (issn, issn_l, n_votes, n_for).

    Between equally many votes the main map's value wins, else the greatest.
    """
    n_manual = require_unique_key(manual, "issn", "issnl_manual").n_rows
    t = _tagged_maps(main, source_map, catalog_map)
    given = t.groupBy("issn").agg(*[F.max(F.when(F.col("m") == m, F.col("issn_l"))).alias(m) for m in ("main", "source", "catalog")])
    by_hand = manual.select("issn", F.struct("issn_l").alias("by_hand"))
    j = given.join(broadcast_if_small(by_hand, n_manual), "issn", "left")
    votes = F.array("main", "source", "catalog")
    elected = (F.when(F.col("source") == F.col("catalog"), F.col("source"))
               .otherwise(F.coalesce("main", F.greatest("source", "catalog"))))
    settled = j.withColumn("issn_l", F.when(F.col("by_hand").isNotNull(), F.col("by_hand.issn_l")).otherwise(elected))
    return settled.select("issn", "issn_l", F.size(F.filter(votes, lambda v: v.isNotNull())).alias("n_votes"),
                          F.size(F.filter(votes, lambda v: F.coalesce(v == F.col("issn_l"), F.lit(False)))).alias("n_for"))


def journal_id_crosswalk(journal: DataFrame, source_map: DataFrame, catalog_map: DataFrame) -> DataFrame:
    """Each journal's ids in both provider databases, through the ISSNs they share.

    ``n_issns`` counts the journal's ISSNs that lead to the id, ``n_journals``
    the journals linked to it.  The provider maps and the counts are written
    before they are joined, so that an ISSN or id shared by very many journals
    is split over tasks.
    """
    ids = cut_lineage(
        source_map.select("issn", F.lit("source").alias("provider"), F.col("journal_id").cast("string").alias("provider_id"),
                          F.col("issn_l").alias("given"))
        .unionByName(catalog_map.select("issn", F.lit("catalog").alias("provider"), F.col("catalog_id").alias("provider_id"),
                                        F.col("issn_l").alias("given"))).where("provider_id is not null"))
    members = F.array_distinct(F.concat(F.array("issn_l"), F.coalesce("issns", F.array().cast("array<string>"))))
    listed = journal.select("issn_l", F.explode(members).alias("issn")).where("issn is not null")
    links = cut_lineage(listed.join(ids, "issn").groupBy("issn_l", "provider", "provider_id").agg(
        F.count(F.lit(1)).alias("n_issns"), F.max(F.coalesce(F.col("given") == F.col("issn_l"), F.lit(False))).alias("same_issn_l")))
    journals = cut_lineage(links.groupBy("provider", "provider_id").agg(F.count(F.lit(1)).alias("n_journals")))
    return links.join(journals, ["provider", "provider_id"]).select(
        "issn_l", "provider", "provider_id", "n_issns", "same_issn_l", "n_journals")


# -- entry points over a folder of tables -----------------------------------

def _maps(spark, base_dir):
    t = Tables(spark, base_dir)
    return (t.issnl_current, resolve_claims(explode_source_claims(t.source_journal), "issn",
                                            ["issn_l", "journal_id"]),
            resolve_claims(catalog_claims(parse_catalog_records(t.catalog_pages)), "issn",
                           ["issn_l", "catalog_id"]))


def run_explode_source_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return explode_source_claims(Tables(spark, base_dir).source_journal)


def _sync(spark: SparkSession, base_dir: str, out_root: str | None, run_id: str | None, table: str,
          build, stop_after: str | None) -> dict[str, DataFrame]:
    """Rebuild provider map ``table``, upsert its lists, commit map and journal together.

    Started again with its run id, a stopped sync goes on from the stages it
    finished; if another job has committed a newer journal table since, the
    lists are upserted into that one.  A sync that has committed changes
    nothing more.
    """
    store = open_store(spark, out_root)
    run_id = run_id or store.new_run_id()
    committed = store.recorded("_commits", run_id)
    if committed:
        return {name: spark.read.parquet(path) for name, path in committed.items()}
    done = {table: store.stage(run_id, table, build)}
    if stop_after != table:
        path = store.committed_paths().get("journal", table_path(base_dir, "journal"))
        journal = spark.read.schema(SCHEMAS["journal"]).parquet(path)
        done["journal"] = store.stage(run_id, "journal", lambda: journals_from_map(journal, done[table], table), path)
        store.commit_stages(run_id)
    return done


def run_source_sync(spark: SparkSession, base_dir: str, out_root: str | None = None, run_id: str | None = None,
                    stop_after: str | None = None, min_pairs: int = SOURCE_MIN_PAIRS) -> dict[str, DataFrame]:
    """Sync the second database's map and the journal lists it supplies."""
    return _sync(spark, base_dir, out_root, run_id, SOURCE_MAP, lambda: sync_source_map(
        Tables(spark, base_dir).source_journal, min_pairs), stop_after)


def run_sync_source_map(spark: SparkSession, base_dir: str, min_pairs: int = SOURCE_MIN_PAIRS) -> DataFrame:
    return run_source_sync(spark, base_dir, min_pairs=min_pairs)[SOURCE_MAP]


def run_sync_source_journals(spark: SparkSession, base_dir: str, min_pairs: int = SOURCE_MIN_PAIRS) -> DataFrame:
    return run_source_sync(spark, base_dir, min_pairs=min_pairs)["journal"]


def run_catalog_sync(spark: SparkSession, base_dir: str, out_root: str | None = None, run_id: str | None = None,
                     stop_after: str | None = None, min_journals: int = CATALOG_MIN_JOURNALS) -> dict[str, DataFrame]:
    """Sync the catalog API's map and the journal lists it supplies."""
    return _sync(spark, base_dir, out_root, run_id, CATALOG_MAP, lambda: sync_catalog_map(
        Tables(spark, base_dir).catalog_pages, min_journals), stop_after)


def run_sync_catalog_map(spark: SparkSession, base_dir: str, min_journals: int = CATALOG_MIN_JOURNALS) -> DataFrame:
    return run_catalog_sync(spark, base_dir, min_journals=min_journals)[CATALOG_MAP]


def run_sync_catalog_journals(spark: SparkSession, base_dir: str, min_journals: int = CATALOG_MIN_JOURNALS) -> DataFrame:
    return run_catalog_sync(spark, base_dir, min_journals=min_journals)["journal"]


def run_resume_provider_syncs(spark: SparkSession, base_dir: str, out_root: str | None = None,
                              min_pairs: int = SOURCE_MIN_PAIRS, min_journals: int = CATALOG_MIN_JOURNALS) -> DataFrame:
    """Stop each provider sync after its map is written, and start it again; returns the journal table.

    Nothing a stopped sync has written is visible before its restart commits
    map and journal table together.  A sync that refuses its input changes
    neither, and the other one still runs.
    """
    store = open_store(spark, out_root)
    store.adopt({"journal": table_path(base_dir, "journal")})

    def interrupted(sync, provider_map: str, **minimum):
        run_id = store.new_run_id()
        sync(spark, base_dir, store.root, run_id, stop_after=provider_map, **minimum)
        sync(spark, base_dir, store.root, run_id, **minimum)
    run_jobs({"source sync": lambda: interrupted(run_source_sync, SOURCE_MAP, min_pairs=min_pairs),
              "catalog sync": lambda: interrupted(run_catalog_sync, CATALOG_MAP, min_journals=min_journals)})
    return store.read("journal", SCHEMAS["journal"])


def run_parse_catalog_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_catalog_records(Tables(spark, base_dir).catalog_pages)


def run_contested_source_issns(spark: SparkSession, base_dir: str) -> DataFrame:
    return contested_source_issns(Tables(spark, base_dir).source_journal)


def run_merged_source_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return merged_source_records(Tables(spark, base_dir).source_journal)


def run_catalog_repeated_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_repeated_records(Tables(spark, base_dir).catalog_pages)


def run_provider_map_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    a = provider_map_agreement(*_maps(spark, base_dir))
    return a.drop("in_main", "in_source", "in_catalog")


def run_provider_disagreement_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return provider_disagreement_summary(provider_map_agreement(*_maps(spark, base_dir)))


def run_provider_list_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return provider_list_conflicts(*_maps(spark, base_dir))


def run_stale_journal_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return stale_journal_lists(Tables(spark, base_dir).journal, *_maps(spark, base_dir))


def run_settle_provider_maps(spark: SparkSession, base_dir: str, out_root: str | None = None,
                             min_lines: int = REGISTRY_MIN_LINES) -> DataFrame:
    """Settle the refreshed main map and both provider maps, and set the journals' lists from the result.

    The settled map and the journal table are committed together.
    """
    store = open_store(spark, out_root)
    t = Tables(spark, base_dir, store)
    main = refresh_issn_map(t.issnl_current, t.issnl_feed, t.issnl_manual, min_lines)
    settled = cut_lineage(settle_maps(main, *_maps(spark, base_dir)[1:], t.issnl_manual))
    journal = journals_from_map(t.journal, settled.where("issn_l is not null"), "settled map")
    return publish(store, {"settled_issn_to_issnl": settled, "journal": journal})["settled_issn_to_issnl"]


def run_journal_id_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    _, source_map, catalog_map = _maps(spark, base_dir)
    return journal_id_crosswalk(Tables(spark, base_dir).journal, source_map, catalog_map)


def run_export_source_claims_csv(spark: SparkSession, base_dir: str,
                                 out_root: str | None = None) -> DataFrame:
    """Write the claims as headerless CSV (as the database dump does) and reload them by position."""
    claims = explode_source_claims(Tables(spark, base_dir).source_journal)
    folder = f"{out_root or fresh_folder(spark, 'export')}/source_claims_csv"
    write_csv(claims, folder, header=False)
    return scan_csv(spark, folder, CLAIM_SCHEMA, header=False, multiline=True)
