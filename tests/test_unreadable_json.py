"""Records that are not the JSON they should be.  All texts are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crosswalk.functions.text import normalize_title
from crosswalk.plans import graphs, metadata, payloads, providers
from crosswalk.sources.tables import SCHEMAS


def _claims(spark, issns):
    rows = [(1, "L", issns, None)]
    return providers.explode_source_claims(spark.createDataFrame(rows, SCHEMAS["source_journal"]))


@pytest.mark.parametrize("text", ["['A']", '["A"] x', "", '["A", null]', '["A"', '{"a": "A"}', '["A"] ["B"]'])
def test_unreadable_issn_lists_fail(spark, text):
    with pytest.raises(Exception):
        _claims(spark, text).collect()


@pytest.mark.parametrize("text, issns", [(None, []), ("[]", []), (' ["A", "B"]\n', ["A", "B"]), (r'["a]\"[", 1]', ['a]"[', "1"])])
def test_readable_issn_lists(spark, text, issns):
    assert [r["issn"] for r in _claims(spark, text).collect()] == issns


@pytest.mark.parametrize("body", ['{"results": [{"id": "1"', "<html>busy</html>", '{"results": [{"id": "1"}, "x"]}'])
def test_unreadable_pages_fail(spark, body):
    pages = spark.createDataFrame([(1, dt.datetime(2026, 10, 1), body)], SCHEMAS["catalog_pages"])
    with pytest.raises(Exception):
        providers.parse_catalog_records(pages).collect()


def test_text_among_registry_nodes_hides_no_title(spark):
    doc = '{"@graph": ["x", 5, null, {"@id": "resource/ISSN/1", "mainTitle": ["T"], "name": null}]}'
    journal = spark.createDataFrame([("1", None, None, None, None, doc)], SCHEMAS["journal"])
    assert [tuple(r) for r in metadata.registry_own_nodes(journal).collect()] == [("1", "T", "null")]


def test_coverage_of_an_empty_journal_table(spark):
    empty = spark.createDataFrame([], SCHEMAS["journal"])
    log = spark.createDataFrame([], SCHEMAS["journal_payloads"])
    assert sorted(map(tuple, payloads.payload_coverage(empty, log).collect())) == [("crossref", 0, 0, 0, 0), ("issn", 0, 0, 0, 0)]


def test_titles_fold_letter_by_letter(spark):
    df = spark.createDataFrame([("ΟΔΟΣ",)], "t string")
    assert df.select(normalize_title("t")).first()[0] == "οδοσ"


def test_payload_texts_are_neither_grouped_nor_sorted_whole(spark, sf_dir):
    log = spark.read.schema(SCHEMAS["journal_payloads"]).parquet(f"{sf_dir}/journal_payloads.parquet")
    plan = payloads.payload_versions(log)._jdf.queryExecution().optimizedPlan().toString()
    assert not [x for x in plan.splitlines() if "Aggregate [" in x and "payload#" in x.split("], [")[0]]
    plan = payloads.latest_payloads(log)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_long_tail_into_a_cycle(spark):
    # 0 -> 1 -> ... -> 203 -> 201
    pairs = spark.range(204).select(F.format_string("%04d", "id").alias("issn"),
                                    F.format_string("%04d", F.when(F.col("id") == 203, 201).otherwise(F.col("id") + 1)).alias("issn_l"))
    found = {r["issn"]: r["steps"] for r in graphs.issnl_chain_roots(pairs).collect()}
    assert found["0000"] == 204 and found["0202"] == 3
