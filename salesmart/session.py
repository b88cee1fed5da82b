"""Session settings and the shared working folder jobs write into.

Jobs that write (table loads, layouts, checkpoints) put their output under
the folder the cluster names in `spark.checkpoint.dir`, which must be on
storage every executor can reach.  Only a local-mode session without that
setting gets a fresh folder of its own, since there the machine's disk is
the whole cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; set one in local mode if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="salesmart-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a folder all executors can reach")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's output."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Settings the jobs are tuned for: adaptive execution and UTC dates."""
    return (builder
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.ui.enabled", "false"))
