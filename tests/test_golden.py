"""Golden cases for the merge, membership, claim and metadata rules.

ISSNs are opaque text, so single letters stand in for them.  All rows are
made up for these tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from crosswalk.functions.json import first_or_scalar
from crosswalk.operators.checks import DataCheckError
from crosswalk.plans import crossref, issn_map, members, metadata, providers
from crosswalk.sources.tables import SCHEMAS

MAP = "issn string, issn_l string"


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_map_refresh_precedence(spark):
    current = spark.createDataFrame([("A", "A"), ("B", "A"), ("C", "C"), ("K", "K")], MAP)
    feed = spark.createDataFrame([("B", "B"), ("C", None), ("E", "A"), ("F", "F"), ("H", "H")], MAP)
    manual = spark.createDataFrame([("F", "A"), ("G", "G"), ("H", None)], MAP)
    out = issn_map.refresh_issn_map(current, feed, manual, min_lines=3)
    assert rows(out, "issn", "issn_l") == sorted(
        [("A", "A"), ("B", "B"), ("C", None), ("E", "A"), ("F", "A"), ("G", "G"), ("H", None),
         ("K", "K")], key=repr)
    again = issn_map.refresh_issn_map(out, feed, manual, min_lines=3)
    assert rows(again, "issn", "issn_l") == rows(out, "issn", "issn_l")


def test_map_refresh_refuses_bad_feeds(spark):
    current = spark.createDataFrame([("A", "A")], MAP)
    feed = spark.createDataFrame([("A", "A"), ("B", "B")], MAP)
    manual = spark.createDataFrame([], MAP)
    issn_map.refresh_issn_map(current, feed, manual, min_lines=3)
    with pytest.raises(DataCheckError):
        issn_map.refresh_issn_map(current, feed, manual, min_lines=4)
    repeated = spark.createDataFrame([("A", "A"), ("A", "B")], MAP)
    with pytest.raises(DataCheckError):
        issn_map.refresh_issn_map(current, repeated, manual, min_lines=1)
    null_manual = spark.createDataFrame([(None, "A")], MAP)
    with pytest.raises(DataCheckError):
        issn_map.refresh_issn_map(current, feed, null_manual, min_lines=1)


def _journal(spark, data):
    return spark.createDataFrame(data, SCHEMAS["journal"])


def test_journal_members_two_passes(spark):
    issn_map_df = spark.createDataFrame(
        [("A", "A"), ("B", "B"), ("C", None), ("E", "A"), ("F", "A"), ("G", "G"), ("H", None),
         ("K", "K")], MAP)
    used = spark.createDataFrame([("B", "B"), ("E", "A"), ("X", "Y"), ("X", "Y"), ("Q", None)], MAP)
    journal = _journal(spark, [("A", ["A"], "t1", None, None, None),
                               ("G", ["old"], "t2", None, None, None),
                               ("Z", ["Z"], "t3", None, None, None)])
    out = members.refresh_journal_members(journal, used, issn_map_df)
    assert rows(out, "issn_l", "issns", "title") == sorted([
        ("A", ["A", "E", "F"], "t1"), ("B", ["B"], None), ("G", ["G"], "t2"),
        ("Y", ["X", "X"], None), ("Z", ["Z"], "t3")], key=repr)


def test_journal_members_refuses_repeated_journal(spark):
    journal = _journal(spark, [("A", ["A"], None, None, None, None)] * 2)
    empty = spark.createDataFrame([], MAP)
    with pytest.raises(DataCheckError):
        members.refresh_journal_members(journal, empty, empty).collect()


SOURCE = [(10, "A", '["A","B"]', None), (1, "B", '["B"]', None), (9, "C", '["B","C"]', None),
          (11, "D", '["D"]', 10), (12, "E", "[]", None), (13, "F", None, None)]


def test_source_sync_independent_maxima(spark):
    src = spark.createDataFrame(SOURCE, SCHEMAS["source_journal"])
    assert providers.explode_source_claims(src).count() == 5
    m = providers.sync_source_map(src, min_pairs=5)
    assert rows(m, "issn", "issn_l", "journal_id") == [("A", "A", 10), ("B", "C", 10), ("C", "C", 9)]
    with pytest.raises(DataCheckError):
        providers.sync_source_map(src, min_pairs=6)
    journal = _journal(spark, [("B", ["B"], None, None, None, None)])
    out = providers.sync_source_journals(journal, src, min_pairs=5)
    assert rows(out, "issn_l", "issns") == [("A", ["A"]), ("B", ["B"]), ("C", ["B", "C"])]


def test_source_claims_fail_on_bad_json(spark):
    src = spark.createDataFrame([(1, "A", '["A",', None)], SCHEMAS["source_journal"])
    with pytest.raises(Exception):
        providers.explode_source_claims(src).collect()


def test_catalog_sync_text_ids(spark):
    page1 = {"pagination": {"pages": 2}, "results": [
        {"id": "10", "issn_l": "A", "issns": ["A", "B"], "title": "extra field"},
        {"id": 1, "issn_l": "B", "issns": ["B"]}]}
    page2 = {"pagination": {"pages": 2}, "results": [
        {"id": "9", "issn_l": "C", "issns": ["B", "C"]}, {"id": "12", "issn_l": "E", "issns": []}]}
    page3 = {"pagination": {"pages": 2}, "results": None}
    pages = spark.createDataFrame(
        [(1, None, json.dumps(page1)), (2, None, json.dumps(page2)), (3, None, json.dumps(page3))],
        "page_no long, fetched_at timestamp, body string")
    recs = providers.parse_catalog_records(pages)
    assert rows(recs, "catalog_id") == [("1",), ("10",), ("12",), ("9",)]
    m = providers.sync_catalog_map(pages, min_journals=4)
    assert rows(m, "issn", "issn_l", "catalog_id") == [("A", "A", "10"), ("B", "C", "9"),
                                                       ("C", "C", "9")]


FIRST_OR_SCALAR = [
    ('"A"', "A"), ('["B","C"]', "B"), ("[]", None), ("[null]", None), ("null", "null"),
    ("12", "12"), ('""', ""), ('"say \\"hi\\""', 'say \\"hi\\'), ('["say \\"hi\\""]', 'say "hi"'),
    ('"a\\tb"', "a\\tb"), ('["a\\tb"]', "a\tb")]


def test_first_or_scalar_cases(spark):
    docs = [('{"t": %s}' % raw, want) for raw, want in FIRST_OR_SCALAR] + [("{}", None)]
    df = spark.createDataFrame(docs, "doc string, want string")
    parsed = df.select(F.from_json("doc", "struct<t:variant>")["t"].alias("v"), "want")
    got = parsed.select(first_or_scalar("v").alias("got"), "want").collect()
    for r in got:
        assert r["got"] == r["want"]


def _registry(issn_l, nodes):
    return json.dumps({"@context": "x", "@graph": [dict(n, **{"@id": f"resource/ISSN/{i}"})
                                                  for i, n in [(issn_l if i is None else i, n)
                                                               for i, n in nodes]]})


def _crossref(title=None, publisher=None):
    msg = {}
    if title is not None:
        msg["title"] = title
    if publisher is not None:
        msg["publisher"] = publisher
    return json.dumps({"message": msg})


def test_metadata_resolution(spark):
    data = [
        ("J1", _crossref("C"), _registry("J1", [(None, {"mainTitle": "R"})])),
        ("J2", _crossref(' "C" '), _registry("J2", [(None, {"mainTitle": "R"})])),
        ("J3", _crossref(""), _registry("J3", [(None, {"mainTitle": "R"})])),
        ("J4", None, _registry("J4", [(None, {"name": "A"}), (None, {"mainTitle": "Z"})])),
        ("J5", None, _registry("J5", [(None, {"mainTitle": "apple"}), (None, {"mainTitle": "Zebra"})])),
        ("J6", None, _registry("J6", [(None, {"name": ["N", "O"]})])),
        ("J7", _crossref("a\tb\u0085"), None),
        ("J8", _crossref('\u0001"a"'), None),
        ("J9", _crossref('" a "'), None),
        ("J10", None, _registry("J10", [("OTHER", {"mainTitle": "x"})])),
    ]
    journal = _journal(spark, [(k, [k], "stale", "stale", c, i) for k, c, i in data])
    manual = spark.createDataFrame([("J1", '"M"', None), ("J2", None, None)], SCHEMAS["journal_manual"])
    out = dict(rows(metadata.resolve_journal_metadata(journal, manual), "issn_l", "title"))
    assert out == {"J1": '"M"', "J2": "C", "J3": "", "J4": "Z", "J5": "Zebra", "J6": "N",
                   "J7": "ab", "J8": '"a', "J9": " a ", "J10": None}


def test_publisher_purge(spark):
    data = [("P1", _crossref(publisher="My CrossRef Test Account")),
            ("P2", _crossref(publisher="Crossref Test")),
            ("P3", _crossref(publisher="Real")),
            ("P4", _crossref(publisher="crossref\ttest")),
            ("P5", None)]
    journal = _journal(spark, [(k, [k], "stale", "stale", c, None) for k, c in data])
    manual = spark.createDataFrame([("P2", None, '"Real"'), ("P3", None, "crossref testing")],
                                   SCHEMAS["journal_manual"])
    out = dict(rows(metadata.resolve_journal_metadata(journal, manual), "issn_l", "publisher"))
    assert out == {"P2": '"Real"', "P4": "crossreftest", "P5": None}
    purged = rows(metadata.purge_candidates(journal, manual), "issn_l", "from_manual")
    assert purged == [("P1", False), ("P3", True)]
    with pytest.raises(DataCheckError):
        repeated = manual.unionByName(manual)
        metadata.resolve_journal_metadata(journal, repeated).collect()


def test_insert_missing_set(spark):
    known = spark.createDataFrame([("A",), ("B",)], "issn string")
    export = spark.createDataFrame([("B",), ("C",)], "issn string")
    assert rows(crossref.sync_crossref_issns(known, export), "issn") == [("A",), ("B",), ("C",)]
    for bad in ([("C",), ("C",)], [(None,)]):
        with pytest.raises(DataCheckError):
            crossref.sync_crossref_issns(known, spark.createDataFrame(bad, "issn string"))


def test_fused_refresh_equals_composition(spark, sf_dir):
    from crosswalk.plans.catalog import refresh_journal_rows
    from crosswalk.plans.payloads import attach_latest_payloads
    from crosswalk.sources.tables import Tables
    t = Tables(spark, sf_dir)
    fused = refresh_journal_rows(t.journal, t.inuse_pairs, t.issnl_current, t.journal_payloads)
    composed = attach_latest_payloads(
        members.refresh_journal_members(t.journal, t.inuse_pairs, t.issnl_current), t.journal_payloads)
    a = fused.exceptAll(composed).count()
    b = composed.exceptAll(fused).count()
    assert (a, b) == (0, 0)
