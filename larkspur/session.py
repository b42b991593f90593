"""Session helpers: where written tables and checkpoints live."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the cluster for written tables and checkpoints.

    Uses ``spark.checkpoint.dir`` from the session.  Only a local session with no such
    setting gets a fresh temporary folder of its own; on a cluster the setting is required
    because a machine-local folder is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="larkspur-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder under the shared root that no other run uses."""
    return f"{shared_root(spark)}/larkspur/{label}-{uuid.uuid4().hex[:12]}"
