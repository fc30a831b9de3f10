"""Vector columns as numpy matrices of one width."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def all_finite(vector: Column) -> Column:
    """Vectors that are there and hold neither NULL nor a non-finite entry."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def same_width(df: DataFrame, vector: str = "vector") -> DataFrame:
    """Fill shorter vectors up with zeros, so that all are as long as the longest."""
    width = df.agg(F.max(F.size(vector))).first()[0] or 0
    zero = F.lit(0).cast(df.schema[vector].dataType.elementType)
    return df.withColumn(vector, F.concat(vector, F.array_repeat(zero, F.lit(width) - F.size(vector))))
