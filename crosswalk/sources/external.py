"""Tables owned by other systems: catalog views and JDBC databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crosswalk.operators.filters import conform


def scan_view(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """All rows of a catalog table or view, conformed to ``schema``."""
    return conform(spark.table(name), schema)


def scan_jdbc(spark: SparkSession, url: str, query: str, partition_column: str,
              lower_bound: int, upper_bound: int, num_partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a query result from another database in ``num_partitions`` parallel ranges.

    The query runs in the source database (filters such as "not merged" and
    the explode of a JSON array belong there), split on ``partition_column``
    between the bounds so that each task reads one slice.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", f"({query}) AS q")
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound))
              .option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions))
              .option("fetchsize", "10000"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
