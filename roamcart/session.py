"""Session settings the jobs rely on, and where stored tables live.

Jobs take an existing `SparkSession`. They pin the session time zone to UTC
(every calendar day, month and day gap in this library is a UTC one) and keep
adaptive execution on so that shuffle partitions are coalesced and skewed join
partitions are split at run time.

Stored tables and streaming checkpoints go under the folder that the cluster
names in `spark.checkpoint.dir`, which must be shared storage on a cluster. Only
a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs (UTC session time zone, adaptive execution)."""
    for key, value in _SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Read from `spark.checkpoint.dir` (or the context's checkpoint directory).
    A local-mode session without one gets a new temporary folder, which is also
    registered as its checkpoint directory; a cluster session without one is an
    error, since a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        try:
            if not spark.sparkContext.getCheckpointDir():
                # Set as a runtime conf only: register it so DataFrame.checkpoint() works.
                spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so stored "
            "tables and checkpoints survive the loss of an executor"
        )
    root = tempfile.mkdtemp(prefix="roamcart-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one job run's tables."""
    root = checkpoint_root(spark)
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file://"):
        os.makedirs(path.replace("file://", ""), exist_ok=True)
    return path
