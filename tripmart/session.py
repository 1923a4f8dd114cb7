"""Session helpers: the shared storage folder and the settings the jobs expect."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a cluster session should carry for these jobs. Adaptive execution coalesces the
# small gold shuffles and splits skewed join partitions (one pickup zone carries a large
# share of all trips).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tripmart", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the whole cluster, taken from `spark.checkpoint.dir`.

    Checkpoints and the tables the jobs write live below it, so they survive the loss of
    any executor. Only a local master may fall back to a fresh temporary folder when the
    setting is missing; a cluster without it is a configuration error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # a remote (Spark Connect) session has no local context
        sc = None
    if configured:
        if sc is not None and sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="tripmart-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, purpose: str = "run") -> str:
    """A fresh folder below the shared folder for one job run's tables."""
    return f"{shared_dir(spark)}/tripmart/{purpose}-{uuid.uuid4().hex}"
