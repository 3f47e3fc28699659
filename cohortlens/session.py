"""Session settings the jobs rely on, applied to a session the caller owns."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings: UTC calendar days, adaptive execution with skew splitting,
# and a broadcast cut-off that adaptive execution checks against measured sizes.
# Post-shuffle partitions are coalesced down to 256 KB rather than 1 MB: the
# stages after the latest-state shuffle parse JSON and are CPU-bound, so small
# inputs still get spread over the cores; large inputs are unaffected.
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
}

OUTPUT_DIR_KEY = "cohortlens.output.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the operators assume."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def output_root(spark: SparkSession) -> str:
    """Folder that named tables and exports are written under.

    Uses ``cohortlens.output.dir`` when set, else the session's warehouse folder,
    which on a cluster is shared storage.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    The setting is read from the session. Only when it is unset, as in a local
    test session, a fresh folder under the output root is chosen for the run.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{output_root(spark)}/_checkpoints/{uuid.uuid4().hex}"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of an output object below the output root."""
    return "/".join([output_root(spark), *parts])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be listed from Python."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
