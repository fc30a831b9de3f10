"""The refresh from landed files takes in whole, well-formed files only.  All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest

from crosswalk.operators.checks import DataCheckError
from crosswalk.plans import landed
from crosswalk.sources.tables import MAP_SCHEMA

NAME = "20261231.ISSN-to-ISSN-L.txt"


def land(folder, files):
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return folder


def test_registry_file_is_picked_by_name(spark, scratch_dir):
    folder = land(os.path.join(scratch_dir, "landing"), {
        NAME: 'ISSN\tISSN-L\r\nA\tB\r\nC\t\r\nD\t""\r\n E \t"x""y"\r\n', "notes.txt": "a\tb\tc\n"})
    got = sorted(map(tuple, landed.registry_file(spark, folder, 5).collect()))
    assert got == [(" E ", 'x"y'), ("A", "B"), ("C", None), ("D", "")]
    with pytest.raises(DataCheckError, match="below the minimum of 6"):
        landed.registry_file(spark, folder, 6)


def test_view_goes_through_a_csv_file(spark, scratch_dir):
    rows = [("A", "B"), ("A", "B"), ("C", None), (None, ""), (" D", 'x,"y"\nz')]
    spark.createDataFrame([("extra", b, a) for a, b in rows], "note string, issn_l string, issn string").createOrReplaceTempView("landed_view")
    before = {t.name for t in spark.catalog.listTables()}
    got = landed.exported_view(spark, "landed_view", os.path.join(scratch_dir, "csv"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(rows, key=repr)
    assert {t.name for t in spark.catalog.listTables()} == before


@pytest.mark.parametrize("files", [{}, {"notes.txt": "A\tB\n"}, {NAME: "ISSN\tISSN-L\nA\tB\tC\nD\tE\n"}, {NAME: "h\th\nA\tA\n", "b" + NAME: "h\th\nB\tB\n"}])
def test_bad_landing_writes_nothing(spark, scratch_dir, small_dir, files):
    folder = land(os.path.join(scratch_dir, "landing"), files)
    spark.createDataFrame([("A", "A")], MAP_SCHEMA).createOrReplaceTempView("landed_pairs")
    out = os.path.join(scratch_dir, "store")
    with pytest.raises(Exception):
        landed.run_refresh_from_landed_files(spark, small_dir, folder, "landed_pairs", out, min_lines=2)
    assert not os.path.exists(out)
