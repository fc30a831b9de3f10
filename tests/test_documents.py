"""Bad stored documents are told apart from sound ones.  All texts are made up for the tests."""

from __future__ import annotations

import pytest

from crosswalk.plans import documents

BAD = ["", " ", "['A']", '{"a": 1', '{"a": 1} x', '["A"] ]', '{"a": 1}}', '{"a": 1} {"a": 2}', "1, 2", "01", "NaN", "[1,]", '"a\tb"',
       "﻿[1]", "[1] ", "[1]\x00", "[1] //", "nul", '"\\x41"', '"a" "b"', "[1], [2]", '1, "b": 2', "1], [2", '1}, {"a": 2']
SOUND = [("crossref", ' {"message": {}}\r\n'), ("crossref", '{"message": {"a": 1, "a": 2}}'), ("crossref", '{"message": {"n": 1%s}}' % ("0" * 5000)),
         ("issn", '{"@graph": []}'), ("issn", '{"@graph": [1, "x", null]}'), ("issns", "[]"), ("issns", '["A", "\\ud800"]'),
         ("page", "{}"), ("page", '{"results": null}'), ("page", '{"results": [{}, {"id": 1}]}'), ("page", '{"results": []}')]
MISSHAPED = [("crossref", "null"), ("crossref", '{"message": null}'), ("crossref", '{"message": [1]}'), ("crossref", '[{"message": {}}]'),
             ("issn", '{"@graph": {}}'), ("issn", "{}"), ("issn", '"@graph"'), ("issns", '["A", null]'), ("issns", "[1]"), ("issns", '"A"'),
             ("page", "[]"), ("page", '{"results": {}}'), ("page", '{"results": [{}, 1]}'), ("page", '{"results": "x", "results": 1}')]


@pytest.mark.parametrize("kind", sorted(documents.SHAPES))
def test_texts_that_are_not_one_json_value(spark, kind):
    rows = [("t", "c", str(i), kind, text) for i, text in enumerate(BAD)]
    df = spark.createDataFrame(rows * 2, "table_name string, column_name string, row_key string, kind string, document string")
    got = sorted((r.document, r.problem) for r in documents.bad_documents(df).collect())
    assert got == sorted((text, "unreadable") for text in BAD)


def test_shapes(spark):
    rows = [("t", "c", str(i), kind, text) for i, (kind, text) in enumerate(SOUND + MISSHAPED)]
    df = spark.createDataFrame(rows, "table_name string, column_name string, row_key string, kind string, document string")
    got = {int(r.row_key): r.problem for r in documents.bad_documents(df).collect()}
    assert got == {i + len(SOUND): "shape" for i in range(len(MISSHAPED))}


def test_doubtful_texts_alone_reach_the_slow_parser(spark):
    """The built-in test agrees with the parser wherever it calls a document good."""
    for kind, text in SOUND + MISSHAPED + [("page", text) for text in BAD]:
        df = spark.range(1).select(documents.one_json_value(documents.F.lit(text)).alias("doc"))
        if df.select(documents.SHAPES[kind](documents.F.col("doc"))).first()[0]:
            assert documents.text_problem(text, kind) is None
