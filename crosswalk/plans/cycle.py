"""All catalog jobs in turn on one lasting store.

The refresh decides which journals exist and what they are called; the
provider syncs then overwrite the ISSN lists of the journals they know.  Each
job starts from what the one before it committed, so a sync never loses a
journal, and the last job that lists a journal's ISSNs decides its list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosswalk.plans.catalog import run_catalog_refresh
from crosswalk.plans.common import CATALOG_MIN_JOURNALS, REGISTRY_MIN_LINES, SOURCE_MIN_PAIRS, open_store, run_jobs
from crosswalk.plans.crossref import run_sync_crossref_issns
from crosswalk.plans.providers import run_catalog_sync, run_source_sync
from crosswalk.sources.tables import SCHEMAS, table_path


def run_catalog_cycle(spark: SparkSession, base_dir: str, out_root: str | None = None,
                      min_lines: int = REGISTRY_MIN_LINES, min_pairs: int = SOURCE_MIN_PAIRS,
                      min_journals: int = CATALOG_MIN_JOURNALS) -> DataFrame:
    """Refresh the catalog, then sync the Crossref ISSNs and both providers; returns the journal table.

    A new store starts with the folder's own tables.  A job that fails leaves
    every table as it was, and the later ones still run.  Afterwards the store
    holds the journal table, the main map with its CSV export, both provider
    maps and, as parts, the set of Crossref ISSNs.
    """
    store = open_store(spark, out_root)
    store.adopt({table: table_path(base_dir, given) for table, given in
                 {"journal": "journal", "issn_to_issnl": "issnl_current", "crossref_issn": "crossref_issn"}.items()})
    run_jobs({
        "catalog refresh": lambda: run_catalog_refresh(spark, base_dir, store, min_lines=min_lines),
        "Crossref sync": lambda: run_sync_crossref_issns(spark, base_dir, store.root),
        "source sync": lambda: run_source_sync(spark, base_dir, store.root, min_pairs=min_pairs),
        "catalog sync": lambda: run_catalog_sync(spark, base_dir, store.root, min_journals=min_journals),
    })
    return store.read("journal", SCHEMAS["journal"])
