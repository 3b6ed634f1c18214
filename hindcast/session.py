"""Session helpers: building a tuned session and finding shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  AQE re-plans joins and coalesces
# partitions from runtime statistics; skew handling splits hot join partitions.
# Scan splits and post-shuffle partitions of about 256 MB keep tasks large
# enough to amortise their start-up on a big history, and small enough to
# sort and aggregate in executor memory without heavy spilling.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ui.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "hindcast", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    when neither is set, the session's warehouse folder is used instead, which
    on a cluster is shared storage too.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, keeping any folder the cluster set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        sc.setCheckpointDir(f"{shared_dir(spark)}/hindcast-checkpoints")
        current = sc.getCheckpointDir()
    return current


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/hindcast-work/{purpose}-{uuid.uuid4().hex[:12]}"
