"""Past runs of the main map: rebuild the catalog as it was, or take one run back.

A run is one snapshot of the whole map, named by the time it committed.  There
is one a week, so the list of run times is small enough for the driver and a
group with one row a run for one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crosswalk.operators.filters import delete_matching
from crosswalk.plans.common import open_store
from crosswalk.plans.history import fetched_values, resolved_values
from crosswalk.plans.metadata import is_test_account
from crosswalk.sources.tables import SCHEMAS, Tables, table_path

RECORDS = ("crossref", "registry")


def run_times(snapshots: DataFrame) -> list[dt.datetime]:
    return sorted(r[0] for r in snapshots.select("run_at").distinct().collect())


def past_releases(snapshots: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per run and journal of its map: the ISSNs, and title and publisher from what had landed by then.

    Per source the fetch with the greatest time, then id, counts.  Test accounts
    are left out of the releases in which they were such.
    """
    members = snapshots.where("issn_l is not null").groupBy("run_at", "issn_l").agg(F.array_sort(F.collect_set("issn")).alias("issns"))
    times = F.array(*[F.lit(t) for t in run_times(snapshots)]).cast("array<timestamp>")
    first = F.array_min(F.filter(times, lambda t: t >= F.col("landed_at")))  # the first release that knew of a fetch
    recency = [F.max(F.when(F.col(r).isNotNull(), F.struct("fetched_at", "fetch_id", r))).alias(r) for r in RECORDS]
    known = fetched_values(payloads).withColumn("run_at", first).where("run_at is not null").groupBy("issn_l", "run_at").agg(*recency)
    rows = members.unionByName(known, allowMissingColumns=True)
    so_far = Window.partitionBy("issn_l").orderBy("run_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("run_at", "issn_l", "issns", *[F.max(r).over(so_far).alias(r) for r in RECORDS]).where("issns is not null")
    named = rows.select("run_at", "issn_l", "issns", *resolved_values({r: F.col(r)[r] for r in RECORDS}))
    return delete_matching(named, is_test_account(F.col("publisher")))


def without_run(snapshots: DataFrame, undone: dt.datetime | None = None) -> DataFrame:
    """The newest map without what run ``undone`` (by default the newest but one) did to it: (issn, issn_l, reverted).

    An ISSN that the run changed and that has not changed since returns to its
    state before, which may be its absence.  An unknown run, or one that none
    precedes, takes nothing back.
    """
    times = run_times(snapshots)
    if undone is None and len(times) > 1:
        undone = times[-2]
    at = times.index(undone) if undone in times else 0
    runs = {"before": times[at - 1], "after": times[at], "now": times[-1]} if at else {"now": times[-1]} if times else {}
    state = F.struct("issn_l")  # NULL where a run does not hold the ISSN

    def in_run(name: str):
        return F.max(F.when(F.col("run_at") == F.lit(runs[name]), state)) if name in runs else F.lit(None).cast("struct<issn_l:string>")
    states = (snapshots.where(F.col("run_at").isin(*runs.values())).groupBy("issn")
              .agg(*[in_run(name).alias(name) for name in ("before", "after", "now")]))
    taken_back = F.lit(bool(at)) & ~F.col("before").eqNullSafe(F.col("after")) & F.col("now").eqNullSafe(F.col("after"))
    return (states.select("issn", F.when(taken_back, F.col("before")).otherwise(F.col("now")).alias("state"), taken_back.alias("reverted"))
            .where("state is not null").select("issn", "state.issn_l", "reverted"))


# -- entry points over a folder of tables -----------------------------------

def run_rebuild_past_releases(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Write every past release to a table of its own, ``release/<time>``, and return them all."""
    t = Tables(spark, base_dir)
    store = open_store(spark, out_root, "releases")
    run_id = store.new_run_id()
    folder = store.table_path("release", run_id)
    releases = past_releases(t.issnl_snapshots, t.journal_payloads)
    name = F.date_format("run_at", "yyyyMMdd'T'HHmmss.SSSSSS")
    releases.withColumn("release", name).write.partitionBy("release").parquet(folder)
    written = spark.read.schema(releases.schema.add("release", "string")).parquet(folder)
    store.commit(run_id, {f"release/{r[0]}": f"{folder}/release={r[0]}" for r in written.select("release").distinct().collect()})
    return written.drop("release")


def run_undo_map_run(spark: SparkSession, base_dir: str, undone: dt.datetime | None = None, out_root: str | None = None) -> DataFrame:
    """Append the newest map without run ``undone`` as a new run; all earlier runs stay as they are."""
    store = open_store(spark, out_root, "map")
    store.adopt({"issnl_snapshots": table_path(base_dir, "issnl_snapshots")})
    result = without_run(store.read_parts("issnl_snapshots", SCHEMAS["issnl_snapshots"]), undone)
    run_id = store.new_run_id()
    now = F.lit(dt.datetime.now(dt.timezone.utc))
    path = store.append("issnl_snapshots", result.select(now.alias("run_at"), "issn", "issn_l", "reverted"), run_id)
    store.commit(run_id, {"issnl_snapshots": path})
    return spark.read.schema(result.schema).parquet(path)
