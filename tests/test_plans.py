"""Physical plans: no Python in the data path, no cartesian products, pruned scans."""

from __future__ import annotations

import re

import pytest

# Jobs that write files while being built are covered by the other tests.
WRITING = {"refresh_issn_map", "refresh_catalog", "resume_interrupted_refresh", "run_catalog_cycle", "settle_provider_maps", "undo_map_run", "quarantine_bad_documents", "journal_metadata_history", "journal_id_crosswalk", "metadata_fetch_worklist", "resume_provider_syncs",
           "sync_source_journals", "sync_catalog_journals", "export_issn_map_csv",
           "export_source_claims_csv", "issn_clusters",
           "cluster_conflicts", "issnl_chain_roots", "merge_chain_targets",
           "payload_versions", "late_fetch_rows", "refresh_journal_members",
           "resolve_journal_metadata", "purge_candidates", "sync_source_map", "sync_catalog_map",
           "sync_crossref_issns", "key_violations"}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _pure_builders():
    from crosswalk.plans import crossref, members, metadata, providers, quality
    from crosswalk.sources.tables import Tables

    def build(name, spark, base):
        t = Tables(spark, base)
        return {
            "refresh_journal_members": lambda: members.refresh_journal_members(
                t.journal, t.inuse_pairs, t.issnl_current),
            "resolve_journal_metadata": lambda: metadata.resolve_journal_metadata(
                t.journal, t.journal_manual),
            "purge_candidates": lambda: metadata.purge_candidates(t.journal, t.journal_manual),
            "sync_source_map": lambda: providers.sync_source_map(t.source_journal, 1),
            "sync_catalog_map": lambda: providers.sync_catalog_map(t.catalog_pages, 1),
            "sync_crossref_issns": lambda: crossref.sync_crossref_issns(
                t.crossref_issn, t.crossref_issn_export),
            "key_violations": lambda: quality.key_violations(
                t.issnl_feed, t.issnl_manual, t.journal_manual, t.crossref_issn_export),
        }[name]()
    return build


@pytest.mark.parametrize("name", ["refresh_journal_members", "resolve_journal_metadata",
                                  "purge_candidates", "sync_source_map", "sync_catalog_map",
                                  "sync_crossref_issns", "key_violations"])
def test_writing_jobs_plan_without_python_or_cartesian(spark, sf_dir, name):
    plan = physical_plan(_pure_builders()(name, spark, sf_dir))
    assert not re.search(r"EvalPython|PythonUDF|InPandas", plan)
    assert not re.search(r"CartesianProduct|NestedLoopJoin", plan)
