"""Periods and changes over time, on small logs made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from crosswalk.operators.sequences import periods
from crosswalk.plans import history, releases
from crosswalk.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 10, 1)


def plain_periods(events, value):
    out = {}
    for key in {k for k, *_ in events}:
        now, rows = [None, None], []
        for _, at, *parts in sorted((e for e in events if e[0] == key), key=lambda e: e[1]):
            now = [new if new is not None else old for new, old in zip(parts, now)]
            if not rows or rows[-1][1] != value(*now):
                rows.append((at, value(*now)))
        out[key] = [(a, b[0] if b else None, v) for (a, v), b in zip(rows, [*rows[1:], None])]
    return out


@pytest.mark.parametrize("segments", [1, 3, 40])
def test_periods_of_a_hot_group_span_segments(spark, segments):
    rng = random.Random(segments)
    events = [(key, at, rng.choice([None, None, "a", "b"]), rng.choice([None, None, None, 1, 2]))
              for key, n in (("hot", 300), ("x", 3), (None, 40), ("y", 1)) for at in rng.sample(range(1000), n)]
    df = spark.createDataFrame(events, "k string, at int, p string, q int").repartition(7)
    got = {}
    for r in periods(df, ["k"], "at", ["p", "q"], lambda now: [now["p"].alias("v"), (now["q"] > 1).alias("w")], segments).collect():
        got.setdefault(r.k, []).append((r.valid_from, r.valid_to, (r.v, r.w)))
    want = plain_periods(events, lambda p, q: (p, None if q is None else q > 1))
    assert {k: sorted(v, key=lambda x: x[0]) for k, v in got.items()} == want


def fetch(fid, hour, source, record, status=200, issn_l="A"):
    at = T0 + dt.timedelta(hours=hour)
    return (fid, issn_l, source, at, at + dt.timedelta(days=fid % 3), status, record and json.dumps(record))


def crossref(title, publisher="P"):
    return {"message": {"title": title, "publisher": publisher}}


def registry(title):
    return {"@graph": [{"@id": "resource/ISSN/A", "mainTitle": title}]}


LOG = [fetch(1, 0, "issn", registry("Old")), fetch(2, 5, "crossref", crossref("New")), fetch(3, 5, "issn", registry("x")),
       fetch(4, 7, "crossref", crossref(' "New" ')), fetch(5, 7, "crossref", crossref("Tie", None)),
       fetch(6, 8, "crossref", None, 404), fetch(7, 9, "crossref", crossref("New")), fetch(8, 9, "issn", {}),
       fetch(9, 3, "crossref", None, issn_l="B"), fetch(10, 4, "issn", {"@graph": []}, issn_l="B")]


def test_metadata_history_of_shuffled_and_repeated_rows(spark):
    want = [("A", 0, 5, "Old", None), ("A", 5, 7, "New", "P"), ("A", 7, 9, "Tie", None), ("A", 9, None, "New", "P"), ("B", 4, None, None, None)]
    for seed in range(2):
        rows = LOG * (seed + 1)
        random.Random(seed).shuffle(rows)
        df = history.journal_metadata_history(spark.createDataFrame(rows, SCHEMAS["journal_payloads"]))
        hours = [tuple(None if v is None else (v - T0).seconds // 3600 if isinstance(v, dt.datetime) else v for v in r) for r in df.collect()]
        assert sorted(hours, key=str) == sorted(want, key=str)


def test_reassignments_skip_absences_and_count_returning_values(spark):
    runs = {"A": ["x", "x", "y", None, None, "x"], "B": ["-", "x", "-", "x", "-", "y"], "C": [None, None, "-", "-", "-", "-"]}
    rows = [(T0 + dt.timedelta(weeks=i), issn, v) for issn, values in runs.items() for i, v in enumerate(values) if v != "-"]
    df = spark.createDataFrame(rows + rows[:9], SCHEMAS["issnl_snapshots"]).repartition(5)
    week = {T0 + dt.timedelta(weeks=i): i for i in range(6)}
    got = sorted((r.issn, week[r.run_at], week[r.previous_run_at], r.old_issn_l, r.new_issn_l, r.change_no)
                 for r in history.issnl_reassignment_history(df).collect())
    assert got == [("A", 2, 1, "x", "y", 1), ("A", 3, 2, "y", None, 2), ("A", 5, 4, None, "x", 3), ("B", 5, 3, "x", "y", 1)]


def test_releases_know_only_what_had_landed(spark):
    """Fetch n lands n % 3 days after it was made; runs follow one another by a day."""
    day = [T0 + dt.timedelta(days=i) for i in range(5)]
    maps = [(day[i], issn, "A") for i in range(5) for issn in ("b", "a")] + [(day[2], "b", "A"), (day[4], "c", None), (day[4], "d", "D")]
    log = [fetch(1, 0, "issn", registry("Registry")), fetch(2, 1, "crossref", crossref("Late")), fetch(3, 30, "crossref", crossref("x", "CrossRef Test 2")),
           fetch(6, 60, "crossref", crossref("New")), fetch(4, 50, "crossref", crossref("Older"))]
    df = releases.past_releases(spark.createDataFrame(maps, SCHEMAS["issnl_snapshots"]), spark.createDataFrame(log * 2, SCHEMAS["journal_payloads"]))
    got = sorted((day.index(r.run_at), r.issn_l, r.issns, r.title, r.publisher) for r in df.collect())
    ab = ["a", "b"]
    assert got == [(0, "A", ab, None, None), (1, "A", ab, "Registry" if log[0][4] <= day[1] else None, None), (3, "A", ab, "New", "P"),
                   (4, "A", ab, "New", "P"), (4, "D", ["d"], None, None)]


def test_undone_run_keeps_what_changed_since(spark):
    runs = [{"a": "1", "b": "1", "c": None, "gone": "1"}, {"a": "2", "b": "2", "c": "2", "new": "2"}, {"a": "2", "b": "3", "c": "2", "new": "2", "x": "3"}]
    rows = [(T0 + dt.timedelta(weeks=i), issn, v) for i, run in enumerate(runs) for issn, v in run.items()]
    df = spark.createDataFrame(rows + rows[:3], SCHEMAS["issnl_snapshots"])

    def undo(at=None):
        return {r.issn: (r.issn_l, r.reverted) for r in releases.without_run(df, at).collect()}
    assert undo() == {"a": ("1", True), "b": ("3", False), "c": (None, True), "gone": ("1", True), "x": ("3", False)}
    assert undo(rows[-1][0]) == {k: (v, v != runs[2].get(k)) for k, v in runs[1].items()}
    for unknown in (T0, T0 + dt.timedelta(hours=1)):
        assert undo(unknown) == {k: (v, False) for k, v in runs[2].items()}
