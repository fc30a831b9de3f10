"""Session settings and the shared work folder.

Jobs that write intermediate files (snapshots, exports, lineage cuts) write
them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be on shared storage (HDFS, object store) on a cluster; only a
session on one machine may do without the setting.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Time zone pins date/hour bucketing to UTC.
# Broadcasts happen only for sides of proven size: planner estimates are not
# trusted (autoBroadcastJoinThreshold -1); AQE converts a join to broadcast
# after measuring the actual shuffled size, and jobs hint a broadcast only for
# tables whose row count they have checked.  AQE also coalesces small shuffle
# partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
}


def build_session(master: str | None = None, app_name: str = "crosswalk",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the session was configured with.

    Reads ``spark.checkpoint.dir`` (or a folder set with
    ``SparkContext.setCheckpointDir``).  On a cluster it raises when neither
    is set: writing intermediate data to a node-local folder would lose it
    with the node.  A local-mode session (one machine, as in tests) without a
    setting gets a fresh temporary folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a SparkContext handle (Spark Connect)
        sc = None
    found = None
    if sc is not None:
        found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found and sc is not None and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="crosswalk-"))
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS or object storage) before running jobs that write files")
    return found.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, never-used folder under the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
