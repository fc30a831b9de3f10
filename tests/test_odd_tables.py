"""Every job on the small tables with NULLs, repeated rows and repeated keys.

A job either returns its rows or refuses its input with DataCheckError, as
its checks require; nothing else may go wrong.
"""

from __future__ import annotations

import os

import pytest

from crosswalk.operators.checks import DataCheckError
from crosswalk.plans import payloads, quality
from tests.compare import duck


def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


# Jobs whose checks must refuse the odd tables, and why.
REFUSED = {
    "sync_crossref_issns": "the export holds NULL and repeated ISSNs",
    "sync_source_journals": "some settled claims have a NULL linking ISSN",
    "sync_source_map": "map and journal commit together, and the journal upsert is refused",
}

# Jobs that go on without the second database's sync, which refuses the odd tables, and the table the next sync starts from.
GOING_ON = {"run_catalog_cycle": "refreshed", "resume_provider_syncs": "journal"}


def test_payload_size_quantiles_within_one_percent(spark, sf_dir):
    got = {r["source"]: r for r in payloads.run_payload_size_quantiles(spark, sf_dir).collect()}
    _, lengths = duck("SELECT DISTINCT ON (fetch_id) source, length(payload) FROM journal_payloads "
                      "WHERE http_status = 200 AND payload IS NOT NULL", sf_dir)
    by_source = {}
    for source, n in lengths:
        by_source.setdefault(source, []).append(n)
    assert set(got) == set(by_source)
    for source, values in by_source.items():
        values.sort()
        n = len(values)
        row = got[source]
        assert row["n_payloads"] == n and row["max_len"] == values[-1]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i for i, v in enumerate(values) if v == row[col]]
            assert ranks, f"{col} is not an actual length"
            target = q * n
            assert min(abs(r + 1 - target) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, sf_dir):
    got = {r["origin"]: r["n_estimate"] for r in quality.run_approx_distinct_issns(spark, sf_dir).collect()}
    exact_sql = {
        "registry": "SELECT count(DISTINCT issn) FROM issnl_feed",
        "inuse": "SELECT count(DISTINCT issn) FROM inuse_pairs",
        "crossref_export": "SELECT count(DISTINCT issn) FROM crossref_issn_export",
        "source": "SELECT count(DISTINCT x) FROM (SELECT unnest(json_transform(issns, '[\"VARCHAR\"]')) AS x "
                  "FROM source_journal WHERE merge_into_id IS NULL)",
        "catalog": "SELECT count(DISTINCT x) FROM (SELECT unnest(r.issns) AS x FROM (SELECT "
                   "unnest(json_transform(body, '{\"results\":[{\"issns\":[\"VARCHAR\"]}]}').results) "
                   "AS r FROM catalog_pages))",
    }
    assert set(got) == set(exact_sql)
    for origin, sql in exact_sql.items():
        exact = duck(sql, sf_dir)[1][0][0]
        assert abs(got[origin] - exact) <= 0.05 * exact, origin
