"""Tables in a snapshot store that are kept up to date bucket by bucket.

Rows are dealt to a fixed number of buckets by a hash of their key.  Each bucket
is a committed folder of its own, so an update writes only the buckets it
touches, and one commit record makes them visible together.  The number of
buckets is part of the committed names: a table keeps the one it began with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from crosswalk.operators.graph import cut_lineage
from crosswalk.sources.snapshots import SnapshotStore

_BUCKET = "__bucket"


class BucketedTable:
    """A table that one job keeps up; others read it through an object of their own."""

    def __init__(self, store: SnapshotStore, table: str, keys: list[str], schema: StructType, buckets: int = 32):
        self.store, self.table, self.keys, self.schema = store, table, keys, schema
        self.paths: dict[int, str] = {}
        self.buckets = buckets
        for name, path in store.committed_paths().items():
            if name.startswith(table + "/"):
                bucket, self.buckets = map(int, name[len(table) + 1:].split("-of-"))
                self.paths[bucket] = path

    @property
    def is_new(self) -> bool:
        return not self.paths

    def bucket_of(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        paths = [path for bucket, path in sorted(self.paths.items()) if buckets is None or bucket in buckets]
        spark = self.store.spark
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace every bucket that ``changes`` has keys in by ``merge(its rows, changes)``."""
        changes = cut_lineage(changes)
        touched = [r[0] for r in changes.select(self.bucket_of()).distinct().collect()]
        if not touched:
            return
        run_id = self.store.new_run_id()
        folder = self.store.table_path(self.table, run_id)
        merged = merge(self.read(touched), changes).withColumn(_BUCKET, self.bucket_of())
        # a large bucket is split over several tasks, each with a file of its own
        merged.hint("rebalance", F.col(_BUCKET)).write.mode("errorifexists").partitionBy(_BUCKET).parquet(folder)
        layout = StructType([*self.schema.fields, StructField(_BUCKET, IntegerType())])
        filled = self.store.spark.read.schema(layout).parquet(folder).select(_BUCKET).distinct().collect()
        new = {r[0]: f"{folder}/{_BUCKET}={r[0]}" for r in filled}
        if new:
            self.store.commit(run_id, {f"{self.table}/{b}-of-{self.buckets}": path for b, path in new.items()})
            self.paths.update(new)
