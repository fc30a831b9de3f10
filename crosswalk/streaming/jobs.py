"""Streaming jobs: newest payloads, hourly fetch counts, the Crossref ISSN set,
the catalog map and the journals' metadata, each maintained as a queryable table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crosswalk.functions.json import parse_json_text, CATALOG_PAGE_SCHEMA
from crosswalk.operators.checks import require_unique_key
from crosswalk.operators.filters import delete_matching
from crosswalk.plans.metadata import is_test_account, resolved
from crosswalk.plans.payloads import SOURCE_COLUMNS, latest_payloads
from crosswalk.sources.buckets import BucketedTable
from crosswalk.sources.snapshots import SnapshotStore
from crosswalk.sources.tables import JOURNAL_COLUMNS, SCHEMAS


def upsert_batches(table: BucketedTable):
    """A ``foreachBatch`` handler that merges each batch into ``table`` by its keys.

    Batches carry absolute values (aggregate state), so a replayed batch
    produces the same table.
    """
    def merge(old: DataFrame, batch: DataFrame) -> DataFrame:
        same = [old[k].eqNullSafe(batch[k]) for k in table.keys]
        return old.join(batch.select(*table.keys), same, "left_anti").unionByName(batch)

    return lambda batch, batch_id: table.update(batch, merge)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def fetch_log_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Fetch-log files as a stream, in landing order."""
    return (spark.readStream.schema(SCHEMAS["journal_payloads"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def latest_payloads_stream(log: DataFrame) -> DataFrame:
    """Newest usable payload per (issn_l, source); late and repeated rows are harmless."""
    ok = log.where((F.col("http_status") == 200) & F.col("payload").isNotNull())
    best = F.max_by(F.struct("fetch_id", "fetched_at", "payload"), F.struct("fetched_at", "fetch_id"))
    return (ok.groupBy("issn_l", "source").agg(best.alias("n"))
              .select("issn_l", "source", "n.fetch_id", "n.fetched_at", "n.payload"))


def hourly_fetch_counts_stream(log: DataFrame) -> DataFrame:
    """Fetches and successful fetches per UTC hour of fetched_at and source.

    A fetch counts once and however late it lands: there is no watermark, and
    the state keeps the id of every fetch counted, spread over the shuffle
    partitions.
    """
    once = log.dropDuplicates(["fetch_id"])
    ok = (F.col("http_status") == 200) & F.col("payload").isNotNull()
    return (once.groupBy(F.window("fetched_at", "1 hour").alias("w"), "source")
                .agg(F.count(F.lit(1)).alias("n_fetches"),
                     F.count(F.when(ok, F.lit(1))).alias("n_ok"))
                .select(F.col("w.start").alias("window_start"), "source", "n_fetches", "n_ok"))


def catalog_map_stream(pages: DataFrame) -> DataFrame:
    """The catalog map maintained per claimed ISSN from streamed page bodies."""
    parsed = pages.select(F.explode(parse_json_text("body", CATALOG_PAGE_SCHEMA, strict=True)["results"]).alias("r"))
    claims = parsed.select(F.explode("r.issns").alias("issn"), F.col("r.issn_l").alias("issn_l"),
                           F.col("r.id").alias("catalog_id"))
    return claims.groupBy("issn").agg(F.max("issn_l").alias("issn_l"),
                                      F.max("catalog_id").alias("catalog_id"))


def maintain(result: DataFrame, store: SnapshotStore, table: str, keys: list[str],
             checkpoint: str, once: bool = True) -> DataFrame:
    """Run a streaming aggregation into ``table`` (update mode, upserted per batch).

    With ``once`` the query processes everything available and stops;
    otherwise it keeps running.  Returns the committed table.
    """
    kept = BucketedTable(store, table, keys, result.schema)
    _process(result.sparkSession, result.writeStream.outputMode("update").foreachBatch(upsert_batches(kept)), checkpoint, once)
    return kept.read()


# Keys and payloads grow with the log: RocksDB keeps them on disk, within a fixed memory per executor.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _process(spark: SparkSession, writer, checkpoint: str, once: bool) -> None:
    """Run a stream; a query takes its settings when it starts, so the session's own are put back."""
    writer = writer.option("checkpointLocation", checkpoint)
    conf = spark.conf
    before = {key: conf.get(key, None) for key in STATE_CONF}
    try:
        for key, value in STATE_CONF.items():
            conf.set(key, value)
        query = (writer.trigger(availableNow=True) if once else writer).start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    _run(query)


SEEN = {source: f"{source}_seen" for source in SOURCE_COLUMNS}


def journal_metadata_table(store: SnapshotStore) -> BucketedTable:
    """All journals with their resolved values and, per source, the fetch their record is from."""
    seen = "struct<fetched_at:timestamp,fetch_id:bigint>"
    schema = StructType(SCHEMAS["journal"].fields + StructType.fromDDL(", ".join(f"{c} {seen}" for c in SEEN.values())).fields)
    return BucketedTable(store, "journal_metadata", ["issn_l"], schema)


def current_journals(store: SnapshotStore) -> DataFrame:
    """The journal table as of the last batch, without test accounts."""
    journals = journal_metadata_table(store).read().select(*JOURNAL_COLUMNS)
    return delete_matching(journals, is_test_account(F.col("publisher")))


def _with_newer_records(journals: DataFrame, fetches: DataFrame) -> DataFrame:
    """Put in the fetched records that are newer than those the journals have from fetches."""
    found = fetches.groupBy("issn_l").agg(*[
        F.max(F.when(F.col("source") == source, F.struct("fetched_at", "fetch_id", "payload"))).alias("new_" + source) for source in SEEN])
    joined = journals.join(found, "issn_l", "left")
    for source, seen in SEEN.items():
        new, column = F.col("new_" + source), SOURCE_COLUMNS[source]
        when = F.struct(new["fetched_at"].alias("fetched_at"), new["fetch_id"].alias("fetch_id"))
        newer = new.isNotNull() & (F.col(seen).isNull() | (when > F.col(seen)))
        joined = joined.withColumns({column: F.when(newer, new["payload"]).otherwise(F.col(column)),
                                     seen: F.when(newer, when).otherwise(F.col(seen))})
    return joined.select(*journals.columns)


def keep_journal_metadata(journal: DataFrame, journal_manual: DataFrame, log: DataFrame, store: SnapshotStore,
                          checkpoint: str, once: bool = True) -> DataFrame:
    """Keep titles and publishers current while metadata fetches arrive as the stream ``log``.

    The store starts from ``journal``.  A batch is folded into the journals it
    has usable fetches for; a late, repeated or replayed row changes nothing,
    since a record only gives way to one fetched later.  Journals of test
    accounts stay in the store and are left out on reading, so that one comes
    back whole when its publisher changes.  Returns :func:`current_journals`.
    """
    table = journal_metadata_table(store)

    def settled(journals: DataFrame) -> DataFrame:
        r = resolved(journals, journal_manual)
        new = {"title": F.col("new_title"), "publisher": F.col("new_publisher")}
        return r.select(*[new.get(c, F.col(c)).alias(c) for c in table.schema.names])
    if table.is_new:
        require_unique_key(journal, "issn_l", "journal")
        unseen = {seen: F.lit(None).cast(table.schema[seen].dataType) for seen in SEEN.values()}
        table.update(settled(journal.withColumns(unseen)), lambda none, rows: rows)

    def fold(batch: DataFrame, batch_id: int) -> None:
        table.update(latest_payloads(batch), lambda journals, fetches: settled(_with_newer_records(journals, fetches)))
    _process(log.sparkSession, log.writeStream.foreachBatch(fold), checkpoint, once)
    return current_journals(store)


def grow_issn_set(known: DataFrame, export_stream: DataFrame, out_root: str,
                  checkpoint: str) -> DataFrame:
    """Add each unseen non-NULL export ISSN to the known set once; quarantine NULL rows.

    Two exactly-once file sinks: the added ISSNs and the quarantined rows.
    The first-seen state is kept by streaming deduplication on the ISSN.
    """
    added = (export_stream.where(F.col("issn").isNotNull())
             .join(known.select("issn"), "issn", "left_anti")
             .dropDuplicates(["issn"]))
    q1 = (added.writeStream.format("parquet").option("path", f"{out_root}/added")
          .option("checkpointLocation", f"{checkpoint}/added").trigger(availableNow=True).start())
    nulls = export_stream.where(F.col("issn").isNull())
    q2 = (nulls.writeStream.format("parquet").option("path", f"{out_root}/quarantine")
          .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start())
    _run(q1)
    _run(q2)
    spark = known.sparkSession
    new = spark.read.schema(SCHEMAS["crossref_issn"]).parquet(f"{out_root}/added")
    return (known.select("issn", F.lit("known").alias("first_seen"))
                 .unionByName(new.select("issn", F.lit("export").alias("first_seen"))))
