"""The full catalog refresh, its audit, and resumption after a stop.

Order: refresh the main map, refresh journal membership from the in-use
pairs and the new map, attach the newest fetched payloads, resolve metadata.
Membership and payloads are applied together: one grouping by ISSN-L and one
join with the journal table, whose rows carry the large stored records.
Every check runs before the first write.  Each stage's output is recorded in
the run's stage log, so a run that stopped midway and is started again with
the same run id reuses its finished stages; the outputs become visible only
through the final commit, which publishes the map, its CSV export and the
journal table together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.operators.checks import require_unique_key
from crosswalk.plans.common import REGISTRY_MIN_LINES
from crosswalk.plans.issn_map import refresh_issn_map
from crosswalk.plans.metadata import resolve_journal_metadata
from crosswalk.plans.payloads import SOURCE_COLUMNS, usable
from crosswalk.session import fresh_folder
from crosswalk.sources.delimited import write_csv
from crosswalk.sources.snapshots import SnapshotStore
from crosswalk.sources.tables import JOURNAL_COLUMNS, MAP_SCHEMA, SCHEMAS, Tables, table_path


def journal_updates(inuse: DataFrame, issn_map: DataFrame, payloads: DataFrame) -> DataFrame:
    """Everything the refresh changes per ISSN-L, from one grouping.

    In-use pairs, map pairs and usable fetches are tagged, unioned and grouped
    by ISSN-L once: member lists are collected (NULL ISSNs and repeats kept)
    and the newest payload per source is a partial ``max_by``, so each task
    sends at most one payload per journal and source through the shuffle.
    """
    s = "string"
    pairs_use = inuse.where(F.col("issn_l").isNotNull()).select(
        "issn_l", F.lit(0).alias("kind"), "issn", F.lit(None).cast(s).alias("source"),
        F.lit(None).cast("struct<fetched_at:timestamp,fetch_id:bigint>").alias("rec"),
        F.lit(None).cast(s).alias("payload"))
    pairs_map = issn_map.where(F.col("issn_l").isNotNull()).select(
        "issn_l", F.lit(1).alias("kind"), "issn", F.lit(None).cast(s).alias("source"),
        F.lit(None).cast("struct<fetched_at:timestamp,fetch_id:bigint>").alias("rec"),
        F.lit(None).cast(s).alias("payload"))
    fetches = payloads.where(usable()).select(
        "issn_l", F.lit(2).alias("kind"), F.lit(None).cast(s).alias("issn"), "source",
        F.struct("fetched_at", "fetch_id").alias("rec"), "payload")
    rows = pairs_use.unionByName(pairs_map).unionByName(fetches)
    kind = F.col("kind")
    member = F.struct(F.col("issn").alias("m"))
    g = rows.groupBy("issn_l").agg(
        F.collect_list(F.when(kind == 0, member)).alias("u"),
        F.collect_list(F.when(kind == 1, member)).alias("p"),
        F.max((kind == 0).cast("int")).alias("nu"),
        F.max((kind == 1).cast("int")).alias("np"),
        *[F.max_by("payload", F.when((kind == 2) & (F.col("source") == src), F.col("rec")))
           .alias("new_" + col) for src, col in SOURCE_COLUMNS.items()])
    return g.select(
        "issn_l",
        F.array_sort(F.transform("u", lambda e: e["m"])).alias("use_list"),
        F.array_sort(F.transform("p", lambda e: e["m"])).alias("map_list"),
        (F.col("nu") == 1).alias("in_use"), (F.col("np") == 1).alias("in_map"),
        *["new_" + col for col in SOURCE_COLUMNS.values()])


def refresh_journal_rows(journal: DataFrame, inuse: DataFrame, issn_map: DataFrame,
                         payloads: DataFrame) -> DataFrame:
    """Membership and newest payloads applied to the journal table in one join.

    Same rows as ``attach_latest_payloads(refresh_journal_members(...))``:
    in-use journals are inserted, lists come from the map when it groups the
    journal, else from the in-use pairs, else stay; stored records are
    replaced by the newest usable fetch of their source.
    """
    upd = journal_updates(inuse, issn_map, payloads)
    j = journal.withColumn("__present", F.lit(True)).join(upd, "issn_l", "full")
    present = F.coalesce(F.col("__present"), F.lit(False))
    in_use = F.coalesce(F.col("in_use"), F.lit(False))
    issns = (F.when(F.coalesce(F.col("in_map"), F.lit(False)), F.col("map_list"))
              .when(in_use, F.col("use_list")).otherwise(F.col("issns")))
    cols = []
    for c in JOURNAL_COLUMNS:
        if c == "issns":
            cols.append(issns.alias(c))
        elif c in SOURCE_COLUMNS.values():
            cols.append(F.coalesce(F.col("new_" + c), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.where(present | in_use).select(*cols)


def refresh_catalog(current: DataFrame, feed: DataFrame, manual: DataFrame,
                    journal: DataFrame, inuse: DataFrame, payloads: DataFrame,
                    journal_manual: DataFrame,
                    min_lines: int = REGISTRY_MIN_LINES) -> tuple[DataFrame, DataFrame]:
    """The refreshed (map, journal) as DataFrames; checks run eagerly."""
    require_unique_key(journal, "issn_l", "journal")
    new_map = refresh_issn_map(current, feed, manual, min_lines)
    rows = refresh_journal_rows(journal, inuse, new_map, payloads)
    return new_map, resolve_journal_metadata(rows, journal_manual)


def run_catalog_refresh(spark: SparkSession, base_dir: str, store: SnapshotStore,
                        run_id: str | None = None, min_lines: int = REGISTRY_MIN_LINES,
                        stop_after: str | None = None, feed: DataFrame | None = None,
                        inuse: DataFrame | None = None) -> DataFrame:
    """Run (or resume) a full refresh into ``store`` and return the committed journal table.

    Stages: ``issn_to_issnl`` (the refreshed main map) and ``journal``
    (membership, newest payloads and resolved metadata).  A stage already
    recorded for ``run_id`` is read back instead of recomputed, and the commit
    publishes the stage folders themselves.  ``stop_after`` ends the run after
    that stage without committing, which is how an operator pauses a long
    refresh.

    The run starts from the store's last committed map and journal table when
    there are any (the previous refresh's outputs), else from the folder's
    ``issnl_current`` and ``journal``.  Resumed, it redoes the stages whose
    table another job has replaced since; a run that has committed is returned
    as it is.  The journal-side checks run first; the feed and the corrections
    are checked by the map stage itself, before its output is written.
    ``feed`` and ``inuse`` take the place of the folder's ``issnl_feed`` and
    ``inuse_pairs``.
    """
    t = Tables(spark, base_dir)
    run_id = run_id or store.new_run_id()
    committed = store.recorded("_commits", run_id)
    if committed:
        return spark.read.schema(SCHEMAS["journal"]).parquet(committed["journal"])
    held = store.committed_paths()
    map_path = held.get("issn_to_issnl", table_path(base_dir, "issnl_current"))
    journal_path = held.get("journal", table_path(base_dir, "journal"))
    current = spark.read.schema(MAP_SCHEMA).parquet(map_path)
    journal = spark.read.schema(SCHEMAS["journal"]).parquet(journal_path)
    require_unique_key(journal, "issn_l", "journal")
    require_unique_key(t.journal_manual, "issn_l", "journal_manual")
    new_map = store.stage(run_id, "issn_to_issnl", lambda: refresh_issn_map(
        current, t.issnl_feed if feed is None else feed, t.issnl_manual, min_lines), map_path)
    if stop_after == "issn_to_issnl":
        return new_map
    new_journal = store.stage(run_id, "journal", lambda: resolve_journal_metadata(
        refresh_journal_rows(journal, t.inuse_pairs if inuse is None else inuse, new_map, t.journal_payloads), t.journal_manual),
        f"{journal_path} {map_path}")
    if stop_after != "journal":
        store.commit_stages(run_id, lambda: {"issn_to_issnl_csv": write_csv(
            new_map, f"{store.root}/exports/issn_to_issnl/{store.new_run_id()}")})
    return new_journal


def journal_snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Inserted, deleted and changed journal rows, column by column (NULL-safe)."""
    b = before.select("issn_l", *[F.col(c).alias("b_" + c) for c in JOURNAL_COLUMNS if c != "issn_l"],
                      F.lit(True).alias("__b"))
    a = after.select("issn_l", *[F.col(c).alias("a_" + c) for c in JOURNAL_COLUMNS if c != "issn_l"],
                     F.lit(True).alias("__a"))
    j = b.join(a, "issn_l", "full")

    def differs(c: str):
        if c == "issns":
            return ~F.array_sort("b_issns").eqNullSafe(F.array_sort("a_issns"))
        return ~F.col("b_" + c).eqNullSafe(F.col("a_" + c))

    change = (F.when(F.col("__b").isNull(), "inserted")
               .when(F.col("__a").isNull(), "deleted").otherwise("changed"))
    whole = F.col("__b").isNull() | F.col("__a").isNull()
    flags = {"issns": "changed_issns", "title": "changed_title", "publisher": "changed_publisher",
             "api_raw_crossref": "changed_crossref", "api_raw_issn": "changed_issn_record"}
    cols = [(whole | differs(c)).alias(name) for c, name in flags.items()]
    out = j.select("issn_l", change.alias("change"), *cols)
    any_change = F.lit(False)
    for name in flags.values():
        any_change = any_change | F.col(name)
    return out.where(any_change)


# -- entry points over a folder of tables -----------------------------------

def run_refresh_catalog(spark: SparkSession, base_dir: str, out_root: str | None = None,
                        min_lines: int = REGISTRY_MIN_LINES) -> DataFrame:
    store = SnapshotStore(spark, out_root or fresh_folder(spark, "catalog"))
    return run_catalog_refresh(spark, base_dir, store, min_lines=min_lines)


def run_journal_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    _, after = refresh_catalog(t.issnl_current, t.issnl_feed, t.issnl_manual, t.journal,
                               t.inuse_pairs, t.journal_payloads, t.journal_manual, min_lines=0)
    return journal_snapshot_diff(t.journal, after)


def run_resume_interrupted_refresh(spark: SparkSession, base_dir: str,
                                   out_root: str | None = None,
                                   min_lines: int = REGISTRY_MIN_LINES) -> DataFrame:
    """Stop a refresh after its map stage, then resume it with the same run id.

    The resumed run reuses the finished stages and commits the same tables a
    clean run would; the returned journal table is the committed one.
    """
    store = SnapshotStore(spark, out_root or fresh_folder(spark, "catalog"))
    run_id = store.new_run_id()
    run_catalog_refresh(spark, base_dir, store, run_id, min_lines, stop_after="issn_to_issnl")
    return run_catalog_refresh(spark, base_dir, store, run_id, min_lines)
