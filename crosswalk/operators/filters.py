"""Row filters and the projection that conforms rows to a target's shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Select, rename and cast ``df`` into ``schema``; columns it lacks become NULL.

    ``renames`` maps a target column to the source column that fills it.
    """
    renames = renames or {}
    cols = []
    for field in schema.fields:
        source = renames.get(field.name, field.name)
        if source in df.columns:
            cols.append(F.col(source).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def delete_matching(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; a NULL predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))
