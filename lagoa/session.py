"""Session defaults and the shared folders jobs may write to."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "lagoa", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so Spark can coalesce small shuffle partitions,
    split skewed join partitions and switch to broadcast joins once it has seen
    the real size of a join side.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The folder comes from the session (``spark.checkpoint.dir`` or one set on
    the context).  Only when neither is set does it fall back to a folder under
    the warehouse, which is shared storage on a cluster as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = posixpath.join(warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder under the warehouse where a job writes its file exports."""
    return posixpath.join(warehouse_dir(spark), "exports", name)
