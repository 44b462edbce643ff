"""Spark session helpers.

Jobs receive a session from the caller. These helpers build one for
scripts and tests and find the shared folder where lineage is cut.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int = 8,
                  app_name: str = "flowwatch") -> SparkSession:
    """A session configured for the panel jobs.

    Adaptive execution stays on so that joins against small dimension
    tables become broadcasts after their size is measured, and skewed
    shuffle partitions are split at run time.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only where none is set.

    On a cluster the folder must be named by ``spark.checkpoint.dir`` (or set
    on the context), because a machine-local folder does not survive the loss
    of an executor. Only a local-mode session gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running flowwatch jobs")
    folder = tempfile.mkdtemp(prefix="flowwatch-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint folder, for stored tables of a job."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    parent = os.path.dirname(base.rstrip("/"))
    return "/".join([parent.rstrip("/"), "flowwatch", *parts])
