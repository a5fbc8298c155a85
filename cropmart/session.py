"""Session-level helpers: where shared job output lives."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder for checkpoints and job tables.

    The folder comes from ``spark.checkpoint.dir``; every executor can reach
    it.  Only a local-mode session without that setting gets a fresh private
    folder, so that tests and notebooks work out of the box.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder that every "
            "executor can reach before running cropmart jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="cropmart-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/cropmart-runs/{label}-{uuid.uuid4().hex}"
