"""Explicit schemas of the catalog tables and a pruning-friendly reader.

Every table is read with a declared schema: nothing is inferred from the data,
so a drifting upstream file fails loudly instead of changing types silently.
Callers select only the columns they use; Parquet column pruning and filter
pushdown then reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

MAP_SCHEMA = T.StructType([T.StructField("issn", S), T.StructField("issn_l", S)])
ISSN_SET_SCHEMA = T.StructType([T.StructField("issn", S)])

SCHEMAS: dict[str, T.StructType] = {
    # registry feed, main map, manual corrections and in-use pairs
    "issnl_feed": MAP_SCHEMA,
    "issnl_current": MAP_SCHEMA,
    "issnl_manual": MAP_SCHEMA,
    "inuse_pairs": MAP_SCHEMA,
    # the main map as each past run left it
    "issnl_snapshots": T.StructType([T.StructField("run_at", T.TimestampType()), *MAP_SCHEMA.fields]),
    # ISSNs used by Crossref works: the known set and the newest export
    "crossref_issn": ISSN_SET_SCHEMA,
    "crossref_issn_export": ISSN_SET_SCHEMA,
    # journal records of the second bibliographic database
    "source_journal": T.StructType([
        T.StructField("journal_id", T.LongType()),
        T.StructField("issn", S),
        T.StructField("issns", S),
        T.StructField("merge_into_id", T.LongType()),
    ]),
    # pages fetched from the journal catalog JSON API
    "catalog_pages": T.StructType([
        T.StructField("page_no", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", S),
    ]),
    # the master journal table
    "journal": T.StructType([
        T.StructField("issn_l", S),
        T.StructField("issns", T.ArrayType(S, True)),
        T.StructField("title", S),
        T.StructField("publisher", S),
        T.StructField("api_raw_crossref", S),
        T.StructField("api_raw_issn", S),
    ]),
    "journal_manual": T.StructType([
        T.StructField("issn_l", S),
        T.StructField("title", S),
        T.StructField("publisher", S),
    ]),
    # log of metadata fetches
    "journal_payloads": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("issn_l", S),
        T.StructField("source", S),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload", S),
    ]),
}

JOURNAL_COLUMNS = [f.name for f in SCHEMAS["journal"].fields]


# Tables that jobs rewrite, and the name each has in a snapshot store.
REWRITTEN = {"issnl_current": "issn_to_issnl", "journal": "journal"}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one catalog table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).journal``.

    With a snapshot ``store``, tables that jobs rewrite come from its last commit, where it has them.
    """

    def __init__(self, spark: SparkSession, base_dir: str, store=None):
        self.spark = spark
        self.base_dir = base_dir
        self.committed = store.committed_paths() if store is not None else {}

    def __getattr__(self, name: str) -> DataFrame:
        if REWRITTEN.get(name) in self.committed:
            return self.spark.read.schema(SCHEMAS[name]).parquet(self.committed[REWRITTEN[name]])
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
