"""Laws of the merge and grouping operators on small random inputs (made up by hypothesis)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crosswalk.operators.groups import collect_members
from crosswalk.operators.merge import insert_missing, update_matched, upsert
from crosswalk.plans.issn_map import refresh_issn_map

KEYS = st.sampled_from(list("ABCDEFGH"))
VALUES = st.one_of(st.none(), st.sampled_from(list("ABCDEFGHxX")), st.just(""))
MAPS = st.dictionaries(KEYS, VALUES, max_size=8)
PAIRS = st.lists(st.tuples(st.one_of(st.none(), KEYS), VALUES), max_size=12)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
MAP = "issn string, issn_l string"


def frame(spark, mapping):
    return spark.createDataFrame(sorted(mapping.items(), key=repr), MAP)


def as_dict(df):
    return {r["issn"]: r["issn_l"] for r in df.collect()}


@SETTINGS
@given(current=MAPS, feed=MAPS, manual=MAPS)
def test_refresh_matches_dictionary_model(spark, current, feed, manual):
    out = refresh_issn_map(frame(spark, current), frame(spark, feed), frame(spark, manual), 0)
    want = {**current, **feed, **manual}
    got = as_dict(out)
    assert got == want and out.count() == len(want)
    again = refresh_issn_map(out, frame(spark, feed), frame(spark, manual), 0)
    assert as_dict(again) == got


@SETTINGS
@given(target=MAPS, source=MAPS)
def test_merge_operator_laws(spark, target, source):
    t, s = frame(spark, target), frame(spark, source)
    assert as_dict(upsert(t, s, "issn")) == {**target, **source}
    updated = as_dict(update_matched(t, s, "issn"))
    assert set(updated) == set(target)
    assert updated == {k: source.get(k, v) if k in source else v for k, v in target.items()}
    grown = as_dict(insert_missing(t, s, "issn"))
    assert all(grown[k] == v for k, v in target.items())
    assert set(grown) == set(target) | set(source)


@SETTINGS
@given(pairs=PAIRS, parts=st.integers(min_value=1, max_value=5))
def test_members_invert_and_partitioning(spark, pairs, parts):
    df = spark.createDataFrame(pairs, "issn string, issn_l string")
    kept = [p for p in pairs if p[1] is not None]
    groups = collect_members(df.where("issn_l IS NOT NULL"), "issn_l", "issn")
    exploded = Counter((m, r["issn_l"]) for r in groups.collect() for m in r["issns"])
    assert exploded == Counter(kept)
    shuffled = collect_members(df.repartition(parts).where("issn_l IS NOT NULL"), "issn_l", "issn")
    assert sorted(map(tuple, shuffled.collect()), key=repr) == sorted(map(tuple, groups.collect()), key=repr)
