"""The metadata fetch log: newest payloads, failures, churn and fetcher activity.

The log is the largest table and arrives with redelivered copies (same
fetch_id, identical rows), late rows and one very active journal.  The jobs
follow three rules:

* the newest fetch is picked by its time and id alone, so a hot journal sends
  one narrow candidate per task through the shuffle; only then are the
  payloads of the fetches picked looked up;
* counting distinct fetches works on a narrow projection (ids, times,
  status, a payload-present flag, a payload length or digest), deduplicated
  by fetch_id, so payload text is never shuffled just to be counted;
* landing order never matters: every choice is by (fetched_at, fetch_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.functions.json import crossref_fields
from crosswalk.operators.ranking import top_k_with_ties
from crosswalk.operators.sequences import count_changes, later_minimum
from crosswalk.plans.members import refresh_journal_members
from crosswalk.plans.metadata import own_nodes
from crosswalk.sources.tables import JOURNAL_COLUMNS, Tables

GROUP = ["issn_l", "source"]
# Stored-record column of the journal table for each fetch source.
SOURCE_COLUMNS = {"crossref": "api_raw_crossref", "issn": "api_raw_issn"}


def usable(df: DataFrame | None = None) -> Column:
    """A usable fetch: HTTP 200 with a payload."""
    return (F.col("http_status") == 200) & F.col("payload").isNotNull()


def recency() -> Column:
    return F.struct("fetched_at", "fetch_id")


def distinct_fetches(payloads: DataFrame, *extra: Column) -> DataFrame:
    """One narrow row per fetch_id: ids, times, status, ok flag and ``extra`` columns."""
    narrow = payloads.select("fetch_id", "issn_l", "source", "fetched_at", "landed_at",
                             "http_status", usable().alias("ok"), *extra)
    return narrow.dropDuplicates(["fetch_id"])


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """Per (issn_l, source) with a usable fetch: the newest one and the usable-fetch count.

    The newest fetch is chosen on narrow columns; only its payload is then looked up.
    """
    ok = payloads.where(usable())
    newest = ok.groupBy(*GROUP).agg(F.max(recency()).alias("n"), F.count_distinct("fetch_id").alias("n_usable"))
    newest = newest.select(*GROUP, "n.fetch_id", "n.fetched_at", "n_usable")
    found = ok.select(*GROUP, "fetch_id", "payload").join(newest.hint("shuffle_hash"), [*GROUP, "fetch_id"])
    return found.dropDuplicates(GROUP).select(*GROUP, "fetch_id", "fetched_at", "payload", "n_usable")


def attach_latest_payloads(journal: DataFrame, payloads: DataFrame) -> DataFrame:
    """Store each journal's newest usable Crossref and registry records in its api_raw columns."""
    for source, column in SOURCE_COLUMNS.items():
        newest = latest_payloads(payloads.where(F.col("source") == source))
        journal = (journal.join(newest.select("issn_l", F.col("payload").alias("__newest")), "issn_l", "left")
                   .withColumn(column, F.coalesce("__newest", column)).drop("__newest"))
    return journal.select(*JOURNAL_COLUMNS)


def fetch_failures(payloads: DataFrame) -> DataFrame:
    f = distinct_fetches(payloads)
    g = f.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(~F.col("ok"), F.lit(1))).alias("n_failures"),
        F.max_by(F.struct("http_status", "ok"), recency()).alias("last"))
    return (g.where(F.col("n_failures") > 0)
             .select(*GROUP, "n_fetches", "n_failures",
                     F.col("last.http_status").alias("last_status"),
                     (~F.col("last.ok")).alias("last_failed")))


def metadata_fetch_worklist(journal: DataFrame, inuse: DataFrame, issn_map: DataFrame, payloads: DataFrame) -> DataFrame:
    """Journals whose Crossref or registry record is missing or whose last fetch failed.

    Journals are those that the membership pass leaves, the newly inserted ones
    included.  ``missing``: neither a stored record nor a usable fetch;
    ``retry``: otherwise, when the newest fetch is not usable.
    """
    # whether a record is there is all that counts, so its text stays behind
    light = journal.withColumns({c: F.when(F.col(c).isNotNull(), "") for c in SOURCE_COLUMNS.values()})
    members = refresh_journal_members(light.withColumns({c: F.lit(None).cast("string") for c in ("title", "publisher")}), inuse, issn_map)
    wanted = members.select("issn_l", F.explode(F.array(*[
        F.struct(F.lit(source).alias("source"), F.col(column).isNotNull().alias("stored"))
        for source, column in SOURCE_COLUMNS.items()])).alias("w")).select("issn_l", "w.*")
    ok = usable()
    log = payloads.groupBy(*GROUP).agg(F.max(ok).alias("fetched"), F.max_by(ok, recency()).alias("last_ok"),
                                       F.max("fetched_at").alias("last_tried_at"))
    j = wanted.join(log, GROUP, "left")
    reason = (F.when(~F.col("stored") & ~F.coalesce("fetched", F.lit(False)), "missing").when(~F.col("last_ok"), "retry"))
    return j.select(*GROUP, reason.alias("reason"), "last_tried_at").where("reason is not null")


def payload_versions(payloads: DataFrame) -> DataFrame:
    """Distinct payload texts and changes between consecutive usable fetches.

    Payloads are compared by their SHA-256 digests, taken before anything is
    shuffled.  Changes follow (fetched_at, fetch_id) order per journal and
    source, with the ordered scan split into range segments so the very active
    journal is spread over many tasks.
    """
    f = distinct_fetches(payloads.where(usable()), F.sha2("payload", 256).alias("digest"))
    changes = count_changes(f, GROUP, ["fetched_at", "fetch_id"], "digest")
    versions = f.groupBy(*GROUP).agg(F.count_distinct("digest").alias("n_versions"),
                                     F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))
    return versions.join(changes, GROUP).select(*GROUP, "n_versions", "n_changes", "first_at", "last_at")


def late_fetch_rows(payloads: DataFrame, allowance_seconds: int = 24 * 3600) -> DataFrame:
    """Fetches that landed more than ``allowance_seconds`` after they were fetched.

    ``superseded``: a usable fetch of the same journal and source with a later
    fetched_at landed before this one, i.e. the earliest landing among
    strictly later usable fetches is earlier than this row's landing.
    """
    f = distinct_fetches(payloads).withColumn("__t", F.unix_micros("fetched_at"))
    delay_us = F.unix_micros("landed_at") - F.col("__t")
    late = later_minimum(f, GROUP, "__t",
                         value=F.when(F.col("ok"), F.unix_micros("landed_at")),
                         wanted=delay_us > allowance_seconds * 1_000_000,
                         out="__later_landing")
    return late.select(
        "fetch_id", *GROUP, "fetched_at", "landed_at",
        F.floor((F.unix_micros("landed_at") - F.col("__t")) / F.lit(1_000_000)).cast("bigint")
         .alias("delay_seconds"),
        F.coalesce(F.col("__later_landing") < F.unix_micros("landed_at"), F.lit(False))
         .alias("superseded"))


def daily_fetch_counts(payloads: DataFrame) -> DataFrame:
    f = distinct_fetches(payloads)
    # the UTC calendar day, whatever the session's time zone
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / F.lit(86_400_000_000)).cast("int"))
    return (f.groupBy(utc_day.alias("day"), "source")
             .agg(F.count(F.lit(1)).alias("n_fetches"),
                  F.count(F.when(F.col("ok"), F.lit(1))).alias("n_ok"),
                  F.count_distinct("issn_l").alias("n_journals")))


def redelivered_fetches(payloads: DataFrame) -> DataFrame:
    """fetch_ids delivered more than once and whether all copies are identical.

    Repeated ids are found on the id column alone; only their rows (about one
    percent of the log) are then compared in full.
    """
    repeated = (payloads.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("n_copies"))
                        .where(F.col("n_copies") >= 2))
    rows = payloads.join(repeated.select("fetch_id"), "fetch_id", "left_semi")
    whole = F.struct(*[F.col(c) for c in payloads.columns])
    same = rows.groupBy("fetch_id").agg(F.min(whole).alias("lo"), F.max(whole).alias("hi"))
    return (repeated.join(same, "fetch_id")
                    .select("fetch_id", "n_copies", (F.col("lo") == F.col("hi")).alias("all_equal")))


def top_fetched_journals(payloads: DataFrame, k: int = 10) -> DataFrame:
    f = distinct_fetches(payloads)
    counts = f.groupBy("issn_l").agg(F.count(F.lit(1)).alias("n_fetches"))
    total = f.count()
    top = top_k_with_ties(counts, "n_fetches", k)
    return top.select("issn_l", "n_fetches",
                      (F.col("n_fetches") / F.lit(float(total))).alias("share"), "rank")


def payload_coverage(journal: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per source: journals, journals with a stored record, with a usable fetch, with either."""
    fetched = (payloads.where(usable()).select("issn_l", "source")
               .groupBy("issn_l").agg(*[
                   F.max((F.col("source") == s).cast("int")).alias("f_" + s)
                   for s in SOURCE_COLUMNS]))
    j = journal.select("issn_l", *SOURCE_COLUMNS.values()).join(fetched, "issn_l", "left")

    def counts(source: str, column: str) -> Column:
        stored, got = F.col(column).isNotNull(), F.coalesce(F.col("f_" + source), F.lit(0)) == 1
        return F.struct(F.lit(source).alias("source"), F.count(F.lit(1)).alias("n_journals"),
                        F.count(F.when(stored, 1)).alias("n_stored"), F.count(F.when(got, 1)).alias("n_fetched"),
                        F.count(F.when(stored | got, 1)).alias("n_either"))
    # one row whatever the journal table holds, so an empty one still reports both sources
    return j.agg(F.array(*[counts(s, c) for s, c in SOURCE_COLUMNS.items()]).alias("r")).select(F.inline("r"))


def payload_size_quantiles(payloads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and maximum, approximate p50/p90/p99 of usable payload lengths."""
    f = distinct_fetches(payloads.where(usable()), F.char_length("payload").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    g = f.groupBy("source").agg(F.count(F.lit(1)).alias("n_payloads"),
                                F.max("len").cast("bigint").alias("max_len"), q.alias("q"))
    return g.select("source", "n_payloads", "max_len",
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99"))


def journal_title_drift(payloads: DataFrame) -> DataFrame:
    """Journals whose title, read from each successive usable fetch, changed.

    The title of a Crossref fetch is its message.title trimmed of spaces; the
    title of a registry fetch is the one the registry rule picks from the
    journal's own nodes.  Per (issn_l, source) with at least one change:
    usable fetches, distinct non-NULL titles, changes between consecutive
    fetches in (fetched_at, fetch_id) order (NULL counts as a title), and the
    oldest and newest fetch's titles.
    """
    ok = payloads.where(usable())
    cr = crossref_fields("payload")["message"]["title"]
    own = own_nodes(F.col("issn_l"), F.col("payload"))
    registry_title = F.coalesce(F.array_min(F.transform(own, lambda n: n["main_title"])),
                                F.array_min(F.transform(own, lambda n: n["name"])))
    title = F.when(F.col("source") == "crossref", F.btrim(cr, F.lit(" "))).otherwise(registry_title)
    f = distinct_fetches(ok, title.alias("title"))
    changes = count_changes(f, GROUP, ["fetched_at", "fetch_id"], "title")
    order = recency()
    summary = f.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_distinct("title").alias("n_titles"),
        F.min_by(F.struct("title"), order)["title"].alias("first_title"),
        F.max_by(F.struct("title"), order)["title"].alias("last_title"))
    return (summary.join(changes, GROUP).where(F.col("n_changes") > 0)
                   .select(*GROUP, "n_fetches", "n_titles",
                           F.col("n_changes").alias("n_title_changes"), "first_title", "last_title"))


# -- entry points over a folder of tables -----------------------------------

def _p(spark, base_dir):
    return Tables(spark, base_dir).journal_payloads


def run_latest_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_payloads(_p(spark, base_dir))


def run_attach_latest_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return attach_latest_payloads(t.journal, t.journal_payloads)


def run_fetch_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch_failures(_p(spark, base_dir))


def run_payload_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return payload_versions(_p(spark, base_dir))


def run_late_fetch_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_fetch_rows(_p(spark, base_dir))


def run_daily_fetch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_fetch_counts(_p(spark, base_dir))


def run_redelivered_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return redelivered_fetches(_p(spark, base_dir))


def run_top_fetched_journals(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_fetched_journals(_p(spark, base_dir))


def run_payload_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return payload_coverage(t.journal, t.journal_payloads)


def run_payload_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return payload_size_quantiles(_p(spark, base_dir))


def run_journal_title_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return journal_title_drift(_p(spark, base_dir))


def run_metadata_fetch_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return metadata_fetch_worklist(t.journal, t.inuse_pairs, t.issnl_current, t.journal_payloads)
