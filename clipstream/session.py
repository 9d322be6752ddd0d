"""Session helpers shared by jobs, tests and command-line runs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "clipstream", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session with the settings every job here assumes.

    UTC session time (event times are epoch milliseconds in UTC), AQE on so
    shuffle partitions coalesce and skewed joins split at run time, and no UI.
    On a cluster, build the session with the cluster's own settings instead and
    keep only ``spark.sql.session.timeZone=UTC``.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession, purpose: str, fallback: str | None = None) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory) so
    that state, staged tables and stream checkpoints land where every executor
    can see them.  ``fallback`` is only used when the session names no such
    directory, as in single-machine tests; the checkpoint directory is then set
    to it so that ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if fallback is None:
            raise ValueError("spark.checkpoint.dir is not set; pass a shared fallback folder")
        root = fallback
        spark.sparkContext.setCheckpointDir(root)
    root = root.rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new shared folder for what a job writes; a single-machine session may leave its place unset."""
    single_machine = spark.sparkContext.master.split("[")[0] == "local"
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return shared_folder(spark, purpose, tempfile.mkdtemp(prefix="clipstream-") if single_machine and not configured else None)


def table_path(root: str, name: str) -> str:
    """Path of one Parquet table under a data folder."""
    return os.path.join(root, f"{name}.parquet")
