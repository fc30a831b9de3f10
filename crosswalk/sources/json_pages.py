"""Paged JSON from the journal catalog API.

The API serves 100 records a page.  Each page body is parsed with a declared
schema and its ``results`` array is expanded in the same task, so reading the
catalog is one parallel scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.functions.json import CATALOG_PAGE_SCHEMA, parse_json_text

RECORD_COLUMNS = ["catalog_id", "issn_l", "issns"]


def page_records(pages: DataFrame, body: str = "body",
                 keep: list[str] | None = None) -> DataFrame:
    """One row per element of each page's ``results``; null or [] give none.

    A body that is not such a page fails the job: skipping it would lose its records.
    """
    keep = keep or []
    parsed = pages.select(*keep, parse_json_text(body, CATALOG_PAGE_SCHEMA, strict=True).alias("__p"))
    rec = parsed.select(*keep, F.explode("__p.results").alias("__r"))
    return rec.select(*keep, F.col("__r.id").alias("catalog_id"),
                      F.col("__r.issn_l").alias("issn_l"), F.col("__r.issns").alias("issns"))


def scan_json_pages(spark: SparkSession, folder: str,
                    glob: str = "page-*.json") -> DataFrame:
    """Read landed page files (one JSON object per file) into catalog records."""
    text = (spark.read.option("pathGlobFilter", glob)
            .text(folder, wholetext=True).withColumnRenamed("value", "body"))
    return page_records(text)
