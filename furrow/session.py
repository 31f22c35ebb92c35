"""Spark session helpers.

``work_dir`` returns the shared folder named by the session's checkpoint directory (``spark.checkpoint.dir``), where
jobs write intermediate tables and streaming checkpoints. On a cluster this must be a shared file system; it is read
from the session and never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when the session has none."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    return sc.getConf().get("spark.checkpoint.dir", None)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for one job run; raises if the session has no checkpoint folder."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) before running jobs that write state")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def builder(app: str = "furrow", master: str | None = None, shuffle_partitions: int | None = None):
    """A session builder with the settings these jobs rely on (ANSI SQL, UTC, adaptive execution, no UI)."""
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b
