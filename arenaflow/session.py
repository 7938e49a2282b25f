"""Session settings the jobs rely on and the shared scratch location.

Jobs that write intermediate or demonstration output put it under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), in a fresh,
uniquely named subfolder per run. On a cluster that setting is required; only
a local-mode session, where the machine's disk is the whole cluster's storage,
gets a fresh temporary folder when none is named.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Raises when the session names none: a job must not guess a local path.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder the "
                "executors can reach before running jobs that write scratch output")
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``df.checkpoint()`` use the shared folder named by ``spark.checkpoint.dir``."""
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/arenaflow-{purpose}-{uuid.uuid4().hex}"
