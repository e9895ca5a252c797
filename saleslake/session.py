"""Spark session helpers and the shared storage locations a job writes to."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every saleslake job relies on: UTC calendar arithmetic, ANSI
# arithmetic (a money overflow must fail the run instead of wrapping) and AQE
# so that join strategy, skew splitting and partition coalescing are decided on
# runtime sizes rather than guesses.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "saleslake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for saleslake jobs.

    On a cluster leave ``master`` unset so the launcher decides; in tests pass
    ``local[N]`` and a small ``shuffle_partitions``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """Folder where the table store keeps its tables: the session's warehouse."""
    path = spark.conf.get("spark.sql.warehouse.dir")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and streaming progress.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  Only when it is
    unset (local runs and tests) a folder inside the warehouse is set as the
    checkpoint directory, so lineage cuts and stream progress always land in
    shared storage, never on a machine-local temporary folder.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = os.path.join(warehouse_dir(spark), "_checkpoints")
    if path.startswith("file:"):
        path = path[len("file:"):]
    path = path.rstrip("/")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path
