"""Jobs that share one snapshot store: reruns, stops and resumption."""

from __future__ import annotations

import os
from functools import partial

import pytest

from crosswalk.operators.checks import DataCheckError
from crosswalk.plans import catalog, crossref, cycle, issn_map, members, providers
from crosswalk.sources.snapshots import SnapshotStore


def _journals(df):
    return {r["issn_l"]: sorted(r["issns"] or [], key=str) for r in df.select("issn_l", "issns").collect()}


source_sync = partial(providers.run_source_sync, min_pairs=1)
catalog_sync = partial(providers.run_catalog_sync, min_journals=1)
refresh = partial(catalog.run_catalog_refresh, min_lines=2)


def test_syncs_in_one_store_keep_each_others_journals(spark, scratch_dir, small_dir):
    store = os.path.join(scratch_dir, "store")
    first = _journals(source_sync(spark, small_dir, store)["journal"])
    second = _journals(catalog_sync(spark, small_dir, store)["journal"])
    third = _journals(members.run_refresh_journal_members(spark, small_dir, store))
    assert set(first) <= set(second) <= set(third)


def test_repeated_crossref_sync_adds_nothing(spark, scratch_dir, small_dir):
    store = os.path.join(scratch_dir, "store")
    once = sorted(r["issn"] for r in crossref.run_sync_crossref_issns(spark, small_dir, store).collect())
    again = sorted(r["issn"] for r in crossref.run_sync_crossref_issns(spark, small_dir, store).collect())
    assert once == again and len(set(once)) == len(once)


def test_stopped_sync_resumes_and_commits_both_tables(spark, scratch_dir, small_dir):
    root = os.path.join(scratch_dir, "store")
    store, name = SnapshotStore(spark, root), "source_issn_to_issnl"
    source_sync(spark, small_dir, root, run_id="run", stop_after=name)
    assert store.committed_paths() == {}
    resumed = source_sync(spark, small_dir, root, run_id="run")
    clean = source_sync(spark, small_dir, os.path.join(scratch_dir, "clean"))
    assert _journals(resumed["journal"]) == _journals(clean["journal"])
    assert set(store.committed_paths()) == {name, "journal"}
    commits = store.committed_paths()
    again = source_sync(spark, small_dir, root, run_id="run")
    assert _journals(again["journal"]) == _journals(clean["journal"]) and store.committed_paths() == commits


@pytest.mark.parametrize("stop_after", ["catalog_issn_to_issnl", "journal"])
def test_sync_resumed_after_another_job_keeps_that_jobs_journals(spark, scratch_dir, small_dir, monkeypatch, stop_after):
    root = os.path.join(scratch_dir, "store")
    with monkeypatch.context() as m:
        if stop_after == "journal":  # the sync ends between its last stage and its commit
            m.setattr(SnapshotStore, "commit_stages", lambda *args: None)
        catalog_sync(spark, small_dir, root, run_id="run", stop_after=stop_after)
    between = _journals(source_sync(spark, small_dir, root)["journal"])
    resumed = _journals(catalog_sync(spark, small_dir, root, run_id="run")["journal"])
    in_turn = os.path.join(scratch_dir, "in-turn")
    source_sync(spark, small_dir, in_turn)
    assert resumed == _journals(catalog_sync(spark, small_dir, in_turn)["journal"])
    assert set(between) <= set(resumed)


@pytest.mark.parametrize("failing", ["csv", "commit"])
def test_refresh_stopped_in_its_last_writes_resumes(spark, scratch_dir, small_dir, monkeypatch, failing):
    store = SnapshotStore(spark, os.path.join(scratch_dir, "store"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")
    with monkeypatch.context() as m:
        m.setattr(*((catalog, "write_csv") if failing == "csv" else (store, "commit")), stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh(spark, small_dir, store, run_id="run")
    # another job's commit in between counts: the refresh goes on from its journal table
    other = SnapshotStore(spark, os.path.join(scratch_dir, "in-turn"))
    for root in (store.root, other.root):
        source_sync(spark, small_dir, root)
    resumed = refresh(spark, small_dir, store, run_id="run")
    assert _journals(resumed) == _journals(refresh(spark, small_dir, other))
    commits = store.committed_paths()
    refresh(spark, small_dir, store, run_id="run")
    assert store.committed_paths() == commits


def test_stopped_refresh_without_other_jobs_equals_a_clean_one(spark, scratch_dir, small_dir):
    store = SnapshotStore(spark, os.path.join(scratch_dir, "store"))
    refresh(spark, small_dir, store, run_id="run", stop_after="journal")
    assert store.committed_paths() == {}
    stages = store.recorded("_stages", "run")
    resumed = refresh(spark, small_dir, store, run_id="run")
    assert store.recorded("_stages", "run") == stages and store.committed_paths()["journal"] == stages["journal"]
    assert _journals(resumed) == _journals(catalog.run_refresh_catalog(spark, small_dir, min_lines=2))


def test_cycle_goes_on_past_refused_jobs(spark, scratch_dir, small_dir):
    root = os.path.join(scratch_dir, "store")
    given = _journals(cycle.run_catalog_cycle(spark, small_dir, root))  # far too few rows for the usual minimum sizes
    store = SnapshotStore(spark, root)
    assert set(store.committed_paths()) == {"journal", "issn_to_issnl", "crossref_issn"}
    assert given == _journals(spark.read.parquet(os.path.join(small_dir, "journal.parquet")))
    part = _journals(cycle.run_catalog_cycle(spark, small_dir, root, min_pairs=1))
    assert set(given) < set(part) and "catalog_issn_to_issnl" not in store.committed_paths()
    whole = _journals(cycle.run_catalog_cycle(spark, small_dir, root, min_lines=2, min_pairs=1, min_journals=1))
    assert {"journal", "issn_to_issnl", "issn_to_issnl_csv", "crossref_issn", "source_issn_to_issnl",
            "catalog_issn_to_issnl"} == set(store.committed_paths())
    assert whole == _journals(store.read("journal"))
    known = {r["issn"] for r in store.read_parts("crossref_issn", "issn string").collect()}
    assert known == {r["issn"] for r in crossref.run_sync_crossref_issns(spark, small_dir).collect()}


def test_truncated_feeds_are_refused_by_default(spark, small_dir):
    for job in (issn_map.run_refresh_issn_map, catalog.run_refresh_catalog, providers.run_source_sync, providers.run_catalog_sync):
        with pytest.raises(DataCheckError, match="below the minimum"):
            job(spark, small_dir)
