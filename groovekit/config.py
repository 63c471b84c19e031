"""Session helpers and the shared work folder.

Stages that are written (snapshots, quarantine tables, datasets, stream state)
go under the folder named by ``spark.checkpoint.dir``, which on a cluster is a
shared file system.  A local session without that setting gets a fresh
temporary folder, which is only acceptable because a local session has a single
machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "groovekit") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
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
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for written stages, from ``spark.checkpoint.dir``.

    Only a local-mode session may fall back to a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for written stages")
        root = tempfile.mkdtemp(prefix="groovekit-")
        spark.sparkContext.setCheckpointDir(root)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job; never reused."""
    path = os.path.join(work_root(spark), "groovekit-runs", f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=False)
    return path
