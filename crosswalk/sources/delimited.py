"""Delimited files: the registry's TSV, warehouse CSV exports, and CSV writers.

Reads always use an explicit schema, bind columns by position and fail on a
ragged line (``FAILFAST``).  NULL and empty text stay apart: an unquoted empty
field is NULL and ``""`` is the empty string.  Files are read without
``multiLine`` when they cannot hold quoted line breaks, so large files split
across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Marker that never occurs in data.  Univocity reports an unquoted empty field
# as this value, which Spark then turns into NULL, while a quoted "" stays the
# empty string.
_NULL_SENTINEL = "\u0000<null>\u0000"

# File-name pattern of the registry's ISSN to ISSN-L table inside its archive.
REGISTRY_FILE_GLOB = "*.ISSN-to-ISSN-L.txt"


def scan_tsv(spark: SparkSession, folder: str, schema: T.StructType,
             glob: str = REGISTRY_FILE_GLOB, header: bool = True) -> DataFrame:
    """Read tab-separated files matching ``glob`` in ``folder``.

    Quoting is off, so every character other than the tab and the line end is
    kept as text; CR LF and LF endings are both accepted.  An empty field is
    NULL.  A line with more or fewer fields than ``schema`` fails the read.
    """
    return (spark.read.schema(schema)
            .option("sep", "\t")
            .option("header", header)
            .option("quote", "")
            .option("pathGlobFilter", glob)
            .option("mode", "FAILFAST")
            .option("enforceSchema", True)
            .csv(folder))


def scan_csv(spark: SparkSession, path: str, schema: T.StructType,
             header: bool = True, multiline: bool = False, sep: str = ",", glob: str = "*") -> DataFrame:
    """Read delimited text with quotes doubled inside quoted values.

    Columns bind by position to ``schema``.  ``multiline`` allows quoted line
    breaks at the cost of reading each file in one task; leave it off for
    files that cannot contain them.
    """
    return (spark.read.schema(schema)
            .option("sep", sep)
            .option("pathGlobFilter", glob)
            .option("header", header)
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", _NULL_SENTINEL)
            .option("mode", "FAILFAST")
            .option("enforceSchema", True)
            .option("multiLine", multiline)
            .csv(path))


def write_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Write ``df`` as CSV that :func:`scan_csv` reads back to the same rows.

    NULL becomes an unquoted empty field, the empty string ``""``; values with
    a comma, quote or line break are quoted with inner quotes doubled; leading
    and trailing spaces are kept.  ``path`` must be a new folder.
    """
    (df.write
       .option("header", header)
       .option("quote", '"')
       .option("escape", '"')
       .option("nullValue", "")
       .option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .mode("errorifexists")
       .csv(path))
    return path
