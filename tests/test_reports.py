"""Semantics of the audit reports on small made-up rows."""

from __future__ import annotations

from crosswalk.plans import crossref, issn_map, members, providers
from crosswalk.sources.tables import SCHEMAS

MAP = "issn string, issn_l string"


def by_key(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_map_change_kinds(spark):
    current = spark.createDataFrame([("A", "A"), ("B", "X"), ("C", None), ("D", "D"), ("E", "E")], MAP)
    feed = spark.createDataFrame([("B", "B"), ("C", "C"), ("D", None), ("F", "F")], MAP)
    manual = spark.createDataFrame([("E", "Z"), ("G", None)], MAP)
    got = by_key(issn_map.map_change_report(current, feed, manual), "issn",
                 "change", "old_issn_l", "new_issn_l", "by_manual")
    assert got == {"B": ("changed", "X", "B", False), "C": ("filled", None, "C", False),
                   "D": ("nulled", "D", None, False), "E": ("changed", "E", "Z", True),
                   "F": ("added", None, "F", False), "G": ("added", None, None, True)}
    summary = {(r["change"], r["by_manual"]): r["n_issns"]
               for r in issn_map.map_change_summary(current, feed, manual).collect()}
    assert summary[("unchanged", False)] == 1 and summary[("added", True)] == 1


def test_manual_effects_and_self_mapping(spark):
    feed = spark.createDataFrame([("A", "A"), ("B", "A"), ("C", None), ("D", "D")], MAP)
    manual = spark.createDataFrame([("A", "A"), ("B", None), ("C", None), ("D", "A"), ("E", "E")], MAP)
    got = by_key(issn_map.manual_override_effects(feed, manual), "issn", "effect")
    assert got == {"A": ("no_op",), "B": ("unmaps",), "C": ("no_op",), "D": ("repoints",),
                   "E": ("adds_key",)}
    m = spark.createDataFrame([("A", "B"), ("B", "C"), ("C", "C"), ("D", "E"), ("F", "G"), ("G", None)], MAP)
    bad = by_key(issn_map.issnl_not_self_mapped(m), "issn_l", "is_key", "own_value", "n_members")
    assert bad == {"B": (True, "C", 1), "E": (False, None, 1), "G": (True, None, 1)}


def test_provider_agreement(spark):
    main = spark.createDataFrame([("A", "A"), ("B", "B"), ("C", None), ("D", "D")], MAP)
    source = spark.createDataFrame([("A", "A", 1), ("B", "X", 2), ("C", "C", 3)],
                                   "issn string, issn_l string, journal_id long")
    catalog = spark.createDataFrame([("A", "A", "1"), ("E", "E", "2")],
                                    "issn string, issn_l string, catalog_id string")
    got = by_key(providers.provider_map_agreement(main, source, catalog), "issn", "n_maps", "agree")
    assert got == {"A": (3, True), "B": (2, False), "C": (2, False), "D": (1, False), "E": (1, False)}
    journal = spark.createDataFrame([("A", ["A"], None, None, None, None),
                                     ("Q", None, None, None, None, None)], SCHEMAS["journal"])
    stale = by_key(providers.stale_journal_lists(journal, main, source, catalog), "issn_l", "n_issns")
    assert stale == {"Q": (None,)}


def test_inuse_reports(spark):
    inuse = spark.createDataFrame([("A", "A"), ("A", "A"), ("B", None), ("x", "Y"), (None, "Y")], MAP)
    m = spark.createDataFrame([("A", "A"), ("x", "Z")], MAP)
    journal = spark.createDataFrame([("Y", ["old"], None, None, None, None)], SCHEMAS["journal"])
    unknown = by_key(members.inuse_journals_unknown_to_map(journal, inuse, m), "issn_l",
                     "new_journal", "issns")
    assert unknown == {"Y": (False, ["x", None])}
    unplaced = {(r["issn"], r["issn_l"]): (r["reason"], r["n_rows"], r["issn_in_map"])
                for r in members.unmapped_inuse_issns(inuse, m).collect()}
    assert unplaced == {("B", None): ("null_issn_l", 1, False), ("x", "Y"): ("unknown_issn_l", 1, True),
                        (None, "Y"): ("unknown_issn_l", 1, False)}


def test_crossref_case_variants(spark):
    known = spark.createDataFrame([("1234-567X",), ("A",)], "issn string")
    export = spark.createDataFrame([("1234-567x",), ("B",), ("B",), (None,)], "issn string")
    got = by_key(crossref.crossref_issns_added(known, export), "issn", "upper_known")
    assert got == {"1234-567x": (True,), "B": (False,)}


def test_quarantine_matches_report(spark, scratch_dir):
    import os
    from crosswalk.plans.quality import KEYED_INPUTS, run_key_violations
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    report = run_key_violations(spark, odd, out_root=scratch_dir)
    expected = {}
    for r in report.collect():
        expected[r["table_name"]] = expected.get(r["table_name"], 0) + r["n"]
    for table, _ in KEYED_INPUTS:
        rows = spark.read.parquet(os.path.join(scratch_dir, table)).count()
        assert rows == expected.get(table, 0), table


def test_metadata_outputs_partition_the_journals(spark, sf_dir, scratch_dir):
    from crosswalk.plans.metadata import run_metadata
    from crosswalk.sources.tables import Tables
    out = run_metadata(spark, sf_dir, out_root=scratch_dir)
    kept = {r["issn_l"] for r in out["journal"].select("issn_l").collect()}
    purged = {r["issn_l"] for r in out["purged_journals"].select("issn_l").collect()}
    everything = {r["issn_l"] for r in Tables(spark, sf_dir).journal.select("issn_l").collect()}
    assert purged and not kept & purged and kept | purged == everything
