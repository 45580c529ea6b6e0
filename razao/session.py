"""Spark session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC timestamps, adaptive execution so shuffle
# partition counts and join strategies follow the real data sizes, and
# skew-join splitting for files that hold a large share of all lines.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "razao",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder for checkpoints and state tables.

    The cluster names it in ``spark.checkpoint.dir``.  When that setting is
    missing, ``fallback`` becomes the session's checkpoint folder, so later
    jobs of the same session share it.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
    sc.setCheckpointDir(fallback)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs, state and checkpoints.

    It is ``spark.checkpoint.dir`` when the cluster sets it.  Only a local
    session without that setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    if sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return checkpoint_dir(spark)
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for this cluster")
    return checkpoint_dir(spark, tempfile.mkdtemp(prefix="razao-"))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the work folder for one job run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str | None:
    """Return the local file-system path of a ``file:`` URI or plain path, else None."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    if "://" in uri:
        return None
    return os.path.abspath(uri)
