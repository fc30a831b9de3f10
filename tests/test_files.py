"""Delimited files, JSON pages and snapshot commits (all rows made up for the tests)."""

from __future__ import annotations

import os

import pytest

from crosswalk.operators.checks import DataCheckError
from crosswalk.plans import issn_map
from crosswalk.sources.delimited import scan_csv, scan_tsv, write_csv
from crosswalk.sources.json_pages import page_records
from crosswalk.sources.snapshots import SnapshotStore
from crosswalk.sources.tables import MAP_SCHEMA

from pyspark.sql import functions as F


def _write(path, text, newline=""):
    with open(path, "w", encoding="utf-8", newline=newline) as fh:
        fh.write(text)


def test_tsv_crlf_and_glob(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    _write(os.path.join(folder, "x.ISSN-to-ISSN-L.txt"),
           'ISSN\tISSN-L\r\n0000-0019\t0000-0019\r\n1234-567x\t\r\n"q"\t a \r\n')
    _write(os.path.join(folder, "notes.txt"), "a\tb\tc\n")
    got = sorted(tuple(r) for r in scan_tsv(spark, folder, MAP_SCHEMA).collect())
    assert got == sorted([("0000-0019", "0000-0019"), ("1234-567x", None), ('"q"', " a ")])


def test_tsv_ragged_line_fails(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    _write(os.path.join(folder, "x.ISSN-to-ISSN-L.txt"), "ISSN\tISSN-L\r\nA\tB\tC\r\n")
    with pytest.raises(Exception):
        scan_tsv(spark, folder, MAP_SCHEMA).collect()


def test_csv_null_empty_quotes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "pairs.csv")
    _write(path, 'issn,issn_l\na,\nb,""\n"c""x",d\n')
    got = sorted(tuple(r) for r in scan_csv(spark, path, MAP_SCHEMA).collect())
    assert got == [("a", None), ("b", ""), ('c"x', "d")]
    ragged = os.path.join(scratch_dir, "ragged.csv")
    _write(ragged, "issn,issn_l\na,b,c\n")
    with pytest.raises(Exception):
        scan_csv(spark, ragged, MAP_SCHEMA).collect()


def test_csv_round_trip(spark, scratch_dir):
    data = [("a", None), ("b", ""), ('c"x', "d,e"), (" s ", "line\nbreak")]
    df = spark.createDataFrame(data, MAP_SCHEMA)
    folder = write_csv(df, os.path.join(scratch_dir, "out"))
    back = scan_csv(spark, folder, MAP_SCHEMA, multiline=True)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(data, key=repr)


def test_records_of_served_pages(spark):
    pages = spark.createDataFrame(
        [(1, '{"results": [{"id": 10, "issn_l": "A", "issns": ["A", "\\u2010B"]}]}'),
         (2, '{"results": null}'),
         (3, '{"results": [{"id": "x\\"y", "issn_l": null, "issns": []}, {"id": "z"}]}')],
        "page_no long, body string")
    assert sorted(map(tuple, page_records(pages).collect()), key=repr) == sorted(
        [("10", "A", ["A", "\u2010B"]), ('x"y', None, []), ("z", None, None)], key=repr)


def test_refresh_writes_nothing_on_failure(spark, scratch_dir, tmp_path):
    base = str(tmp_path / "tables")
    os.makedirs(base)
    spark.createDataFrame([("A", "A")], MAP_SCHEMA).write.parquet(base + "/issnl_current.parquet")
    spark.createDataFrame([("A", "B"), ("A", "C")], MAP_SCHEMA).write.parquet(base + "/issnl_feed.parquet")
    spark.createDataFrame([], MAP_SCHEMA).write.parquet(base + "/issnl_manual.parquet")
    out_root = os.path.join(scratch_dir, "store")
    with pytest.raises(DataCheckError):
        issn_map.run_refresh_issn_map(spark, base, out_root=out_root)
    assert not os.path.exists(out_root)


def test_commit_publishes_outputs_together(spark, scratch_dir):
    store = SnapshotStore(spark, os.path.join(scratch_dir, "store"))
    assert store.committed_paths() == {}
    a = spark.createDataFrame([("A", "A")], MAP_SCHEMA)
    run1 = store.new_run_id()
    p1 = store.write("map", a, run1)
    p2 = store.write("journal_like", a, run1)
    assert store.read("map") is None
    store.commit(run1, {"map": p1, "journal_like": p2})
    assert store.committed_paths() == {"map": p1, "journal_like": p2}
    run2 = store.new_run_id()
    store.write("map", a.withColumn("issn_l", F.lit("B")), run2)
    assert store.read("map").first()["issn_l"] == "A"


def test_scan_json_pages_from_landed_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "pages")
    os.makedirs(folder)
    bodies = {"page-1.json": '{"pagination": {"pages": 2},\n "results": [{"id": 10, "issn_l": "A", "issns": ["A"]}]}',
              "page-2.json": '{"pagination": {"pages": 2}, "results": []}',
              "page-3.json": '{"pagination": {"pages": 2}, "results": null}',
              "notes.txt": "not a page"}
    for name, body in bodies.items():
        _write(os.path.join(folder, name), body)
    from crosswalk.sources.json_pages import scan_json_pages
    got = [tuple(r) for r in scan_json_pages(spark, folder).collect()]
    assert got == [("10", "A", ["A"])]
