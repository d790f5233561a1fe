"""Spark session settings and the shared work area.

Jobs that must write intermediate or final tables put them under the folder
named by ``spark.checkpoint.dir``, which on a cluster is a shared,
fault-tolerant location (HDFS, an object store).  It is read from the
session; only a local session without it gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "roadwatch",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with settings suited to the reports.

    Adaptive execution stays on: it coalesces small shuffle partitions,
    splits skewed ones (vehicle id 0 alone holds about a tenth of all
    reports) and turns joins into broadcasts only after measuring a side.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a private one in local mode.

    On a cluster the setting must name shared storage; a folder on one
    machine would not survive the loss of that machine.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a shared folder: jobs write their work tables there")
    folder = tempfile.mkdtemp(prefix="roadwatch-")
    sc.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    return folder


def work_area(spark: SparkSession, job_name: str) -> str:
    """A new, empty folder for one run of ``job_name`` under the checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "roadwatch", job_name, uuid.uuid4().hex)
