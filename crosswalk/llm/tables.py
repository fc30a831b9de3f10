"""Intermediate results as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crosswalk.session import fresh_folder


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared work folder: computed once, small on disk, safe from lost executors."""
    path = fresh_folder(df.sparkSession, "part")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
