"""Streaming jobs resume after a stop without losing or repeating rows.

The fetch-log rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from crosswalk.plans.catalog import run_catalog_refresh
from crosswalk.plans.payloads import latest_payloads
from crosswalk.sources.buckets import BucketedTable
from crosswalk.sources.snapshots import SnapshotStore
from crosswalk.sources.tables import SCHEMAS
from crosswalk.streaming import jobs

T0 = dt.datetime(2026, 10, 1)


def fetch(fid, issn_l, source, hours, landed_hours, status=200, payload="p"):
    return (fid, issn_l, source, T0 + dt.timedelta(hours=hours),
            T0 + dt.timedelta(hours=landed_hours), status, payload)


BATCH_1 = [fetch(1, "A", "crossref", 0, 1, payload="a1"),
           fetch(2, "A", "crossref", 5, 6, payload="a2"),
           fetch(3, "B", "issn", 1, 2, status=404, payload=None)]
BATCH_2 = [fetch(2, "A", "crossref", 5, 6, payload="a2"),           # redelivered copy
           fetch(4, "A", "crossref", 3, 200, payload="a-late"),     # late, older than fetch 2
           fetch(5, "B", "issn", 7, 8, payload="b1")]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMAS["journal_payloads"]).coalesce(1).write.parquet(folder)


def test_latest_payloads_stream_resumes(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    store = SnapshotStore(spark, os.path.join(scratch_dir, "tables"))
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    _land(spark, BATCH_1, os.path.join(landing, "b1"))

    def run():
        stream = (spark.readStream.schema(SCHEMAS["journal_payloads"])
                  .option("recursiveFileLookup", True).parquet(landing))
        return jobs.maintain(jobs.latest_payloads_stream(stream), store, "latest",
                             ["issn_l", "source"], checkpoint)

    first = {(r["issn_l"], r["source"]): r["payload"] for r in run().collect()}
    assert first == {("A", "crossref"): "a2"}
    _land(spark, BATCH_2, os.path.join(landing, "b2"))
    second = run().select("issn_l", "source", "fetch_id", "fetched_at", "payload")
    batch = latest_payloads(spark.createDataFrame(BATCH_1 + BATCH_2, SCHEMAS["journal_payloads"]))
    want = batch.select("issn_l", "source", "fetch_id", "fetched_at", "payload")
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, want.collect()))


def test_stream_state_is_kept_out_of_the_heap(spark, scratch_dir):
    landing, checkpoint = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "checkpoint")
    provider = "spark.sql.streaming.stateStore.providerClass"
    own = spark.conf.get(provider)
    _land(spark, BATCH_1, landing)
    jobs.maintain(jobs.latest_payloads_stream(jobs.fetch_log_stream(spark, landing)),
                  SnapshotStore(spark, os.path.join(scratch_dir, "tables")), "latest", ["issn_l", "source"], checkpoint)
    with open(os.path.join(checkpoint, "offsets", "0"), encoding="utf-8") as settings:
        assert "RocksDBStateStoreProvider" in settings.read()
    assert spark.conf.get(provider) == own


def test_hourly_counts_stream_counts_copies_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    store = SnapshotStore(spark, os.path.join(scratch_dir, "tables"))
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    _land(spark, BATCH_1, os.path.join(landing, "b1"))

    def run():
        stream = (spark.readStream.schema(SCHEMAS["journal_payloads"])
                  .option("recursiveFileLookup", True).parquet(landing))
        return jobs.maintain(jobs.hourly_fetch_counts_stream(stream), store, "hourly",
                             ["window_start", "source"], checkpoint)

    run()
    _land(spark, BATCH_2, os.path.join(landing, "b2"))
    got = {(r["window_start"], r["source"]): (r["n_fetches"], r["n_ok"]) for r in run().collect()}
    assert got == {(T0, "crossref"): (1, 1), (T0 + dt.timedelta(hours=5), "crossref"): (1, 1),
                   (T0 + dt.timedelta(hours=1), "issn"): (1, 0),
                   (T0 + dt.timedelta(hours=3), "crossref"): (1, 1),
                   (T0 + dt.timedelta(hours=7), "issn"): (1, 1)}


def test_crossref_set_stream_quarantines_nulls(spark, scratch_dir):
    known = spark.createDataFrame([("A",), ("B",)], "issn string")
    landing = os.path.join(scratch_dir, "landing")
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "checkpoint")
    exports = [[("B",), ("C",), (None,)], [("C",), ("D",), ("c",)]]
    for i, rows in enumerate(exports):
        spark.createDataFrame(rows, "issn string").coalesce(1).write.parquet(os.path.join(landing, f"e{i}"))
        stream = (spark.readStream.schema("issn string").option("recursiveFileLookup", True)
                  .parquet(landing))
        result = jobs.grow_issn_set(known, stream, out, checkpoint)
    got = sorted(map(tuple, result.collect()))
    assert got == [("A", "known"), ("B", "known"), ("C", "export"), ("D", "export"), ("c", "export")]
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 1


def test_paused_refresh_publishes_nothing(spark, scratch_dir, sf_dir):
    store = SnapshotStore(spark, os.path.join(scratch_dir, "store"))
    run_id = store.new_run_id()
    run_catalog_refresh(spark, sf_dir, store, run_id=run_id, min_lines=2, stop_after="issn_to_issnl")
    assert store.committed_paths() == {}
    resumed = run_catalog_refresh(spark, sf_dir, store, run_id=run_id, min_lines=2)
    fresh = run_catalog_refresh(spark, sf_dir, SnapshotStore(spark, os.path.join(scratch_dir, "s2")), min_lines=2)
    key = F.col("issn_l")
    assert sorted(map(tuple, resumed.orderBy(key).collect())) == sorted(map(tuple, fresh.orderBy(key).collect()))
    assert set(store.committed_paths()) == {"issn_to_issnl", "issn_to_issnl_csv", "journal"}


def test_consecutive_refreshes_chain_through_the_store(spark, scratch_dir, sf_dir):
    store = SnapshotStore(spark, os.path.join(scratch_dir, "store"))
    run_catalog_refresh(spark, sf_dir, store, min_lines=2)
    first_map = store.committed_paths()["issn_to_issnl"]
    run_catalog_refresh(spark, sf_dir, store, min_lines=2)
    second_map = store.committed_paths()["issn_to_issnl"]
    assert first_map != second_map
    a, b = spark.read.parquet(first_map), spark.read.parquet(second_map)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _record(publisher):
    return '{"message": {"title": "T", "publisher": "%s"}}' % publisher


def test_journal_metadata_stream_brings_a_purged_journal_back_whole(spark, scratch_dir):
    old = _record("Stored")
    journal = spark.createDataFrame([("A", ["A", "a"], None, None, old, None), ("B", None, "x", "y", None, None),
                                     ("C", [], None, None, old, None)], SCHEMAS["journal"])
    manual = spark.createDataFrame([("C", "By hand", None)], SCHEMAS["journal_manual"])
    batches = [[fetch(1, "A", "crossref", 1, 1, payload=_record("Crossref Test Account")), fetch(2, "?", "crossref", 1, 1, payload=old)],
               [fetch(3, "A", "crossref", 3, 3, payload=_record("Press"))],
               [fetch(4, "A", "crossref", 2, 9, payload=_record("Late")), fetch(3, "A", "crossref", 3, 3, payload=_record("Press"))]]
    store = SnapshotStore(spark, os.path.join(scratch_dir, "tables"))
    landing, seen = os.path.join(scratch_dir, "landing"), []
    for i, rows in enumerate(batches):
        _land(spark, rows, os.path.join(landing, f"b{i}"))
        log = spark.readStream.schema(SCHEMAS["journal_payloads"]).option("recursiveFileLookup", True).parquet(landing)
        jobs.keep_journal_metadata(journal, manual, log, store, os.path.join(scratch_dir, "checkpoint"))
        seen.append(sorted(map(tuple, jobs.current_journals(store).collect())))
    rest = [("B", None, None, None, None, None), ("C", [], "By hand", "Stored", old, None)]
    whole = ("A", ["A", "a"], "T", "Press", _record("Press"), None)
    assert seen == [rest, [whole, *rest], [whole, *rest]]


def test_a_batch_with_one_key_rewrites_one_bucket(spark, scratch_dir):
    store = SnapshotStore(spark, os.path.join(scratch_dir, "tables"))
    table = BucketedTable(store, "t", ["k"], spark.range(0).selectExpr("id as k", "id as v").schema, 16)
    handle = jobs.upsert_batches(table)
    handle(spark.range(200).selectExpr("id as k", "0L as v"), 0)
    before = store.committed_paths()
    handle(spark.range(1).selectExpr("7L as k", "1L as v"), 1)
    after = store.committed_paths()
    assert len(before) == 16 and sum(after[name] != path for name, path in before.items()) == 1
    again = BucketedTable(store, "t", ["k"], table.schema)  # keeps the number of buckets it began with
    assert again.buckets == 16 and dict(again.read().collect()) == {**dict.fromkeys(range(200), 0), 7: 1}
