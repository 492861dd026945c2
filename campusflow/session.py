"""Session conventions shared by every job.

All campus data is UTC, so every job pins the session time zone to UTC before
it derives dates or formats timestamps.  Jobs that must persist intermediate
tables (landed days, silver and gold tables, stream checkpoints) write them
under the shared folder the cluster names in ``spark.checkpoint.dir``; each run
takes a fresh sub-folder so reruns never read a half-written location.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or a directory already set
    on the context).  Only a local-mode session without one gets a fresh
    folder of its own; a cluster session without one is a configuration error,
    because a machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        try:
            context = spark.sparkContext
        except Exception:  # a Spark Connect session has no local context; the setting suffices
            return configured.rstrip("/")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder (HDFS, S3, ...) before running campusflow jobs"
        )
    # spark.checkpoint.dir cannot be changed on a running session; the context's
    # checkpoint directory can, and later calls find it there.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="campusflow-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/campusflow/{job}/{uuid.uuid4().hex}"
