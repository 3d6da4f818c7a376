"""Where jobs keep intermediate output: the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or ``setCheckpointDir``).

    Jobs that must write before they can read (publishing, landing, streaming
    checkpoints) and loops that cut lineage use it. On a cluster it must be
    set, since a machine-local folder is not visible to other executors; only a
    local-mode session without one gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tunegrid-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``name``."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return f"{root}/tunegrid-work/{name}-{uuid.uuid4().hex[:12]}"
