"""Versioned table snapshots with an atomic, multi-table commit.

Parquet files cannot be updated in place, and a job must never overwrite the
files it is reading.  Each run therefore writes every output to a fresh
folder, ``<root>/tables/<table>/<run_id>``, and then appends one commit record
listing all of the run's outputs to ``<root>/_commits``.  The record is a
single small file written by one Spark task, so it appears whole or not at
all: two tables written by one run (a provider map and the journal table)
become visible together.  Readers take, per table, the path named by the
latest commit; folders of runs that never committed are ignored.

Stage outputs of a run can also be recorded in ``<root>/_stages`` so that a
run stopped midway resumes from its finished stages instead of recomputing
them (see :meth:`SnapshotStore.stage`).  A stage is recorded with the folders
it was built on: when another run has committed a newer table in the meantime,
the stages built on the old one are redone and no change is lost.  Jobs that
write the same tables of a store run one after another, as no lock keeps two
commits apart.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_LOG_SCHEMA = "run_id string, seq bigint, table_name string, path string, base string"


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths -------------------------------------------------------------
    def table_path(self, table: str, run_id: str) -> str:
        return f"{self.root}/tables/{table}/{run_id}"

    @staticmethod
    def new_run_id() -> str:
        return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"

    # -- logs --------------------------------------------------------------
    def _read_log(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(f"{self.root}/{name}")
        except AnalysisException:
            return None

    def _append_log(self, name: str, run_id: str, paths: dict[str, str], base: str | None = None) -> None:
        seq = time.time_ns()
        rows = [(run_id, seq, t, p, base) for t, p in sorted(paths.items())]
        (self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1)
             .write.mode("append").json(f"{self.root}/{name}"))

    def recorded(self, name: str, run_id: str) -> dict[str, str]:
        """The paths that log ``name`` (_stages or _commits) holds for one run."""
        return {table: path for table, (path, _) in self._records(name, run_id).items()}

    def _records(self, name: str, run_id: str) -> dict[str, tuple[str, str | None]]:
        log = self._read_log(name)
        if log is None:
            return {}
        return {r["table_name"]: (r["path"], r["base"])
                for r in log.where(F.col("run_id") == run_id).orderBy("seq").collect()}

    def adopt(self, paths: dict[str, str]) -> None:
        """Make existing folders the first version of those tables that the store does not hold yet."""
        held = self.committed_paths()
        new = {table: path for table, path in paths.items() if table not in held}
        if new:
            self.commit(self.new_run_id(), new)

    # -- writes ------------------------------------------------------------
    def write(self, table: str, df: DataFrame, run_id: str) -> str:
        """Write ``df`` as a new snapshot folder of ``table``; nothing is published yet."""
        path = self.table_path(table, run_id)
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, run_id: str, paths: dict[str, str]) -> None:
        """Publish all ``paths`` of one run together."""
        self._append_log("_commits", run_id, paths)

    def commit_stages(self, run_id: str, export=dict) -> None:
        """Publish the stage folders of a run, with the paths that ``export()`` writes; at most once per run."""
        if not self.recorded("_commits", run_id):
            self.commit(run_id, self.recorded("_stages", run_id) | export())

    def append(self, table: str, df: DataFrame, run_id: str) -> str:
        """Write ``df`` as a new part of append-only ``table``; visible once committed.

        Earlier parts are never rewritten: readers of an append-only table
        take every committed part (:meth:`read_parts`).
        """
        return self.write(table, df, run_id)

    def stage(self, run_id: str, name: str, build, base: str | None = None) -> DataFrame:
        """Return stage ``name`` of ``run_id``, computing and recording it if absent.

        ``build`` is a zero-argument function returning the stage DataFrame and
        ``base`` names the folders it builds on; a stage recorded with another
        base is out of date and computed again.
        A finished stage is read back from its recorded folder, which also cuts
        the lineage of everything downstream.
        """
        path, built_on = self._records("_stages", run_id).get(name, (None, None))
        if path is not None and built_on == base:
            return self.spark.read.parquet(path)
        path = f"{self.root}/stages/{run_id}/{name}-{uuid.uuid4().hex[:8]}"
        build().write.mode("errorifexists").parquet(path)
        self._append_log("_stages", run_id, {name: path}, base)
        return self.spark.read.parquet(path)

    # -- reads -------------------------------------------------------------
    def committed_paths(self) -> dict[str, str]:
        """Per table, the folder named by the latest commit that lists it."""
        log = self._read_log("_commits")
        if log is None:
            return {}
        latest = log.groupBy("table_name").agg(F.max_by("path", "seq").alias("path"))
        return {r["table_name"]: r["path"] for r in latest.collect()}

    def part_paths(self, table: str) -> list[str]:
        """Every committed folder of append-only ``table``, oldest first."""
        log = self._read_log("_commits")
        if log is None:
            return []
        rows = log.where(F.col("table_name") == table).orderBy("seq").select("path").collect()
        return [r["path"] for r in rows]

    def read_parts(self, table: str, schema) -> DataFrame | None:
        paths = self.part_paths(table)
        return self.spark.read.schema(schema).parquet(*paths) if paths else None

    def read(self, table: str, schema=None) -> DataFrame | None:
        path = self.committed_paths().get(table)
        if path is None:
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(path)
