"""Spark session settings and shared work folders.

Every job in this package expects the session time zone to be UTC: calendar
years, day periods and formatted dates are all defined on UTC time.  Jobs that
publish snapshots or keep streaming state write under the folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tradewind",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """A session configured the way the jobs expect it.

    On a cluster pass ``master=None`` and let spark-submit decide; size
    ``shuffle_partitions`` so one shuffle partition stays around 128-256 MB
    at the data volume being processed.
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
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all date logic is defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def with_partitions(spark: SparkSession, partitions: int) -> SparkSession:
    """A session with the settings of ``spark`` whose shuffles have exactly ``partitions`` partitions.

    For steps whose rows need far more memory than their shuffled bytes tell.
    Views and settings of ``spark`` stay as they are.
    """
    sized = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            sized.conf.set(key, value)
    sized.conf.set("spark.sql.shuffle.partitions", str(partitions))
    sized.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return sized


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published snapshots.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh private folder, so single-machine runs work
    out of the box; a cluster session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tradewind-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
