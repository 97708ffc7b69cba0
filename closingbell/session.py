"""Spark session settings and the shared working folder for written tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from closingbell.sources.warehouse import new_version


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "closingbell") -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session.

    A local session without one gets its own folder; on a cluster the setting
    is required, since a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    own = tempfile.mkdtemp(prefix="closingbell-")
    sc.setCheckpointDir(own)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's written tables under the shared root."""
    return f"{shared_root(spark)}/closingbell/{name}-{new_version()}"
