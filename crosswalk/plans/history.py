"""The catalog over time: what a journal was called when, and how the main map changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crosswalk.functions.json import crossref_fields
from crosswalk.functions.text import clean_value, trim_spaces
from crosswalk.operators.sequences import periods
from crosswalk.plans.metadata import own_nodes, registry_title
from crosswalk.plans.payloads import usable
from crosswalk.sources.tables import Tables


def fetched_values(payloads: DataFrame) -> DataFrame:
    """Usable fetches with what their record says: (title, publisher) in ``crossref``, (title) in ``registry``.

    Only the struct of a fetch's own source is set.  Taken out of the records
    before anything is shuffled.
    """
    record = crossref_fields("payload")["message"]
    crossref = F.struct(trim_spaces(record["title"]).alias("title"), trim_spaces(record["publisher"]).alias("publisher"))
    own = own_nodes(F.col("issn_l"), F.when(F.col("source") == "issn", F.col("payload")))
    rows = payloads.where(usable()).select("*", own.alias("own"))
    return rows.select("issn_l", "source", "fetched_at", "landed_at", "fetch_id",
                       F.when(F.col("source") == "crossref", crossref).alias("crossref"),
                       F.when(F.col("source") == "issn", F.struct(registry_title(F.col("own")).alias("title"))).alias("registry"))


def resolved_values(records: dict) -> list:
    """Title and publisher as the metadata run picks them, without manual values."""
    title = clean_value(F.coalesce(records["crossref"]["title"], records["registry"]["title"]))
    return [title.alias("title"), clean_value(records["crossref"]["publisher"]).alias("publisher")]


def journal_metadata_history(payloads: DataFrame) -> DataFrame:
    """The title and publisher each journal had in which period, by its fetched records.

    Per source the usable fetch with the greatest time, then id, is current.
    """
    events = fetched_values(payloads).groupBy("issn_l", "fetched_at").agg(
        *[F.max_by(source, F.when(F.col(source).isNotNull(), F.col("fetch_id"))).alias(source) for source in ("crossref", "registry")])
    return periods(events, ["issn_l"], "fetched_at", ["crossref", "registry"], resolved_values)


def issnl_reassignment_history(snapshots: DataFrame) -> DataFrame:
    """Every change of an ISSN's linking ISSN between the runs that hold it, numbered per ISSN.

    A run is compared with the latest earlier one that has the ISSN.  A group
    holds one row a run, copies aside; a copy equals the row before it.
    """
    order = Window.partitionBy("issn").orderBy("run_at")
    before = F.lag(F.struct("run_at", "issn_l")).over(order)
    changed = (snapshots.select("issn", "run_at", "issn_l", before.alias("before"))
               .where(F.col("before").isNotNull() & ~F.col("before.issn_l").eqNullSafe(F.col("issn_l"))))
    return changed.select("issn", "run_at", F.col("before.run_at").alias("previous_run_at"), F.col("before.issn_l").alias("old_issn_l"),
                          F.col("issn_l").alias("new_issn_l"), F.row_number().over(order).alias("change_no"))


# -- entry points over a folder of tables -----------------------------------

def run_journal_metadata_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return journal_metadata_history(Tables(spark, base_dir).journal_payloads)


def run_issnl_reassignment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return issnl_reassignment_history(Tables(spark, base_dir).issnl_snapshots)
