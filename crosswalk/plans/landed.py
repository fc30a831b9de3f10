"""The catalog refresh from files as they land.

The registry's map arrives as a tab-separated file among others in a folder,
and the ISSN pairs in use as a view of the warehouse.  Both are taken in before
the refresh begins: a missing, short or ragged registry file stops the job
while every table is as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from crosswalk.operators.checks import DataCheckError, require_min_rows
from crosswalk.operators.graph import cut_lineage
from crosswalk.plans.catalog import run_catalog_refresh
from crosswalk.plans.common import REGISTRY_MIN_LINES, open_store
from crosswalk.session import fresh_folder
from crosswalk.sources.delimited import REGISTRY_FILE_GLOB, scan_csv, write_csv
from crosswalk.sources.external import scan_view
from crosswalk.sources.tables import MAP_SCHEMA


def registry_file(spark: SparkSession, folder: str, min_lines: int = REGISTRY_MIN_LINES,
                  glob: str = REGISTRY_FILE_GLOB) -> DataFrame:
    """The map in the one file of ``folder`` whose name matches ``glob``, after counting its lines."""
    lines = spark.read.option("pathGlobFilter", glob).text(folder)
    files = lines.inputFiles()
    if len(files) != 1:
        raise DataCheckError(f"{folder}: {len(files)} files are named like {glob}, not one")
    require_min_rows(lines.count(), min_lines, files[0])
    return scan_csv(spark, folder, MAP_SCHEMA, sep="\t", glob=glob)


def exported_view(spark: SparkSession, view: str, folder: str) -> DataFrame:
    """All pairs of ``view``, through a CSV file in the new ``folder``.

    The view is computed once, under a temporary name that is gone afterwards.
    """
    name = f"tmp_our_issns_{uuid.uuid4().hex}"
    cut_lineage(scan_view(spark, view, MAP_SCHEMA)).createTempView(name)
    try:
        write_csv(spark.table(name), folder)
    finally:
        spark.catalog.dropTempView(name)
    return scan_csv(spark, folder, MAP_SCHEMA, multiline=True)


def run_refresh_from_landed_files(spark: SparkSession, base_dir: str, registry_folder: str, view: str,
                                  out_root: str | None = None, min_lines: int = REGISTRY_MIN_LINES) -> DataFrame:
    """Refresh the catalog with the landed registry file and the view's pairs; returns the journal table.

    All other tables come from ``base_dir``, or from the store where it holds newer ones.
    """
    feed = cut_lineage(registry_file(spark, registry_folder, min_lines))  # reads every line, so a ragged one fails here
    inuse = exported_view(spark, view, f"{fresh_folder(spark, 'export')}/inuse_pairs_csv")
    return run_catalog_refresh(spark, base_dir, open_store(spark, out_root), min_lines=min_lines, feed=feed, inuse=inuse)
