"""Session settings and shared output locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.reelhouse.output.dir"
REPEATED_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"  # valid JSON objects may repeat a key; the last value counts


def build_session(master: str | None = None, app_name: str = "reelhouse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    Timestamps in the raw tables are UTC wall-clock values, so the session time zone is UTC.
    AQE re-plans joins and coalesces shuffle partitions at run time; skew-join splitting is on.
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
        REPEATED_KEYS_CONF: "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Root folder for files the jobs write: the configured output dir, else the warehouse."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return warehouse.rstrip("/") + "/reelhouse_files"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared output root for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none (as in local tests), one is set under the shared output root,
    which on a cluster lies on shared storage rather than on one machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{shared_dir(spark)}/checkpoints"
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can inspect local output in tests."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
