"""Column functions and small operators (values made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosswalk.functions.text import (clean_value, issn_problem, normalize_title,
                                      register_sql_functions, trim_spaces)
from crosswalk.operators.filters import conform, delete_matching
from crosswalk.operators.groups import min_candidates
from crosswalk.operators.ranking import top_k_with_ties


def test_issn_problem(spark):
    cases = [("0000-0019", None), ("0317-8471", None), ("2049-3630", None), ("0000-001X", "check"),
             ("1234-567x", "pattern"), ("1234567X", "pattern"), ("1234‐5679", "pattern"),
             (" 0000-0019", "pattern"), ("0000-0019 ", "pattern"), ("0000-0018", "check")]
    df = spark.createDataFrame(cases, "v string, want string")
    for r in df.select(issn_problem("v").alias("got"), "want", "v").collect():
        assert r["got"] == r["want"], r["v"]


def test_cleaning_order(spark):
    df = spark.createDataFrame([('  "x"\t ',), ("\u0001\"a\"",), ("a\u0085b\u009f",), (None,)], "t string")
    got = [r[0] for r in df.select(clean_value(trim_spaces("t"))).collect()]
    assert got == ['x"', '"a', "ab", None]


def test_sql_registered_cleaning(spark):
    register_sql_functions(spark)
    assert spark.sql("SELECT strip_control_chars('a\tb\u0085c d')").first()[0] == "abc d"


def test_normalize_title(spark):
    df = spark.createDataFrame([("  Annals of\tExamples ",), ("ANNALS OF EXAMPLES",)], "t string")
    assert {r[0] for r in df.select(normalize_title("t")).collect()} == {"annals of examples"}


def test_conform_and_delete(spark):
    df = spark.createDataFrame([("1", "a", "x"), ("2", None, "y")], "id string, name string, extra string")
    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("missing", T.StringType())])
    out = conform(df, schema, {"key": "id"})
    assert out.schema == schema and out.count() == 2
    kept = delete_matching(out, F.col("name") == "a").collect()
    assert [r["key"] for r in kept] == [2]


def test_min_candidates(spark):
    df = spark.createDataFrame([("k", None, "b"), ("k", None, "a"), ("j", "Zebra", "x"), ("j", "apple", None)],
                               "key string, main string, name string")
    got = {r["key"]: r["pick"] for r in min_candidates(df, "key", ["main", "name"]).collect()}
    assert got == {"k": "a", "j": "Zebra"}


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 3), ("e", 1)], "k string, n long")
    got = {r["k"]: r["rank"] for r in top_k_with_ties(df, "n", 3).collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 3}


def test_variant_helpers(spark):
    from crosswalk.functions.json import json_child, json_is_array, json_text, to_json_text
    df = spark.createDataFrame([('{"a": {"b": [1, "x"]}, "n": null}',)], "doc string")
    v = F.parse_json("doc")
    r = df.select(to_json_text(json_child(v, "$.a")).alias("child"),
                  json_text(v, "$.a.b[1]").alias("text"),
                  json_text(v, "$.n").alias("null_text"),
                  json_text(v, "$.missing").alias("missing"),
                  json_is_array(json_child(v, "$.a.b")).alias("is_array")).first()
    assert r["child"] == '{"b":[1,"x"]}' and r["text"] == "x"
    assert r["null_text"] is None and r["missing"] is None and r["is_array"] is True
