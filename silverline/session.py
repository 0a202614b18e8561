"""Session helpers: building a session and finding shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "silverline",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or return a session configured the way the pipelines expect.

    Times without zone are wall-clock times, so the session time zone is pinned
    to UTC; adaptive execution re-plans shuffles at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only
    a local-mode session without the setting gets a fresh temporary folder,
    which is then recorded as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors before running this job"
        )
    folder = tempfile.mkdtemp(prefix="silverline-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_area(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run's tables and stream checkpoints."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
