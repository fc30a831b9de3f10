"""Stored JSON documents that cannot be used, set aside for repair.

One unreadable page or ISSN list stops a provider sync, and a damaged record
silently costs a journal its title.  Every document is tested against the JSON
grammar and then for the shape its reader expects; nothing here fails on a bad
text.  The test is made of built-in expressions.  Only documents that it doubts
are read again by a Python parser, because the built-in one also turns down a
few sound texts, such as objects that repeat a name.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.functions.json import is_json_object, one_json_value
from crosswalk.plans.common import open_store, publish
from crosswalk.plans.payloads import SOURCE_COLUMNS
from crosswalk.sources.tables import Tables

UNREADABLE, SHAPE = "unreadable", "shape"


def _page(doc: Column) -> Column:
    results = F.try_variant_get(doc, "$.results", "variant")
    listed = F.try_variant_get(doc, "$.results", "array<variant>")
    return is_json_object(doc) & (results.isNull() | F.is_variant_null(results) | F.forall(listed, is_json_object))


def _issn_list(doc: Column) -> Column:
    return F.forall(F.try_variant_get(doc, "$", "array<variant>"), lambda i: F.schema_of_variant(i) == "STRING")


# What the readers of each kind of document need, for a parsed document.
SHAPES = {
    "page": _page,
    "issns": _issn_list,
    "crossref": lambda doc: is_json_object(F.try_variant_get(doc, "$.message", "variant")),
    "issn": lambda doc: F.try_variant_get(doc, "$['@graph']", "array<variant>").isNotNull(),
}


def _not_a_number(name: str):
    raise ValueError(name)


def text_problem(text: str, kind: str) -> str | None:
    """``unreadable``, ``shape`` or None, by the same rules as the expressions above."""
    try:
        doc = json.loads(text, parse_constant=_not_a_number, parse_int=float, parse_float=float)
    except (ValueError, RecursionError):
        return UNREADABLE
    if kind == "issns":
        good = isinstance(doc, list) and all(isinstance(i, str) for i in doc)
    elif not isinstance(doc, dict):
        good = False
    elif kind == "page":
        results = doc.get("results")
        good = results is None or isinstance(results, list) and all(isinstance(r, dict) for r in results)
    else:
        good = isinstance(doc.get("message"), dict) if kind == "crossref" else isinstance(doc.get("@graph"), list)
    return None if good else SHAPE


def stored_documents(t: Tables) -> DataFrame:
    """Every stored document: where it is, its kind and its text."""
    def column(df: DataFrame, table: str, key: str, text: str, kind) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(text).alias("column_name"),
                         F.col(key).cast("string").alias("row_key"), kind.alias("kind"), F.col(text).alias("document"))
    docs = (column(t.catalog_pages, "catalog_pages", "page_no", "body", F.lit("page"))
            .unionByName(column(t.source_journal, "source_journal", "journal_id", "issns", F.lit("issns")))
            .unionByName(column(t.journal_payloads.where("http_status = 200"), "journal_payloads", "fetch_id", "payload", F.col("source"))))
    for source, text in SOURCE_COLUMNS.items():
        docs = docs.unionByName(column(t.journal, "journal", "issn_l", text, F.lit(source)))
    return docs.where("document is not null")


def bad_documents(docs: DataFrame) -> DataFrame:
    """The documents with a problem, each place once, with their text."""
    parsed = docs.withColumn("parsed", one_json_value("document"))
    good = F.lit(False)
    for kind, shape in SHAPES.items():
        good = F.when(F.col("kind") == kind, shape(F.col("parsed"))).otherwise(good)
    doubtful = parsed.where(~F.coalesce(good, F.lit(False))).drop("parsed")
    known = doubtful.where(F.col("kind").isin(*SHAPES))

    def judge(texts: pa.Array, kinds: pa.Array) -> pa.Array:
        return pa.array([text_problem(t, k) for t, k in zip(texts.to_pylist(), kinds.to_pylist())], pa.string())
    judged = known.withColumn("problem", F.arrow_udf(judge, "string")("document", "kind")).where("problem is not null")
    return (judged.select("table_name", "column_name", "row_key", "problem", "document")
            .dropDuplicates(["table_name", "column_name", "row_key"]))


def run_quarantine_bad_documents(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the bad documents with their whole text to a quarantine table and return where they are."""
    found = bad_documents(stored_documents(Tables(spark, base_dir)))
    return publish(open_store(spark, out_root, "quarantine"), {"bad_documents": found})["bad_documents"].drop("document")
