"""Helpers shared by the job modules: minimum sizes, stores, job chains and SQL files."""

from __future__ import annotations

import logging
from collections.abc import Callable
from importlib import resources

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from crosswalk.operators.checks import DataCheckError
from crosswalk.session import fresh_folder
from crosswalk.sources.snapshots import SnapshotStore

# Minimum feed sizes below which a feed is taken to be truncated and refused.
# These are the production values: lines of the registry file (header
# included), claims exported by the second database, records served by the
# catalog API.
REGISTRY_MIN_LINES = 2_000_000
SOURCE_MIN_PAIRS = 150_000
CATALOG_MIN_JOURNALS = 90_000

def reference_sql(name: str) -> str:
    """The DuckDB statement that states what query ``name`` returns."""
    return resources.files("crosswalk.plans").joinpath("sql", f"{name}.sql").read_text()


def available_reference_sql() -> list[str]:
    folder = resources.files("crosswalk.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def open_store(spark: SparkSession, out_root: str | None = None, purpose: str = "catalog") -> SnapshotStore:
    """The store at ``out_root``, which jobs share; without one, a new store for this run alone."""
    return SnapshotStore(spark, out_root or fresh_folder(spark, purpose))


def publish(store: SnapshotStore, outputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write each output as a fresh snapshot and commit them all together.

    Nothing is visible until the single commit record lands; a failure before
    it leaves only unreferenced folders.  Returns the committed snapshots.
    """
    run_id = store.new_run_id()
    paths = {name: store.write(name, df, run_id) for name, df in outputs.items()}
    store.commit(run_id, paths)
    return {name: store.spark.read.schema(outputs[name].schema).parquet(path)
            for name, path in paths.items()}


def run_jobs(jobs: dict[str, Callable[[], object]]) -> dict[str, Exception]:
    """Run ``jobs`` in order, each whether or not the ones before it succeeded.

    A job commits everything or nothing, so one that refuses its input or fails
    leaves the tables as they were.  Returns the failures by job.
    """
    failed: dict[str, Exception] = {}
    for name, job in jobs.items():
        try:
            job()
        except (DataCheckError, PySparkException) as reason:
            logging.getLogger(__name__).warning("%s failed and changed nothing: %s", name, reason)
            failed[name] = reason
    return failed
