"""Session settings the jobs rely on, and the shared folder tables live in."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Runtime SQL settings suited to these jobs at any scale.  Only settings that
# can change at runtime are listed; cluster sizing (executors, memory,
# shuffle partitions) belongs to whoever launches the session.
RUNTIME_SETTINGS = {
    # Strict casts: a value that does not fit its staging type fails the job.
    "spark.sql.ansi.enabled": "true",
    # Re-plan at runtime: coalesce small shuffles, turn joins whose build side
    # proves small at runtime into broadcast joins, and split skewed join
    # partitions (a single listing holds a tenth of all bookings).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RUNTIME_SETTINGS` to ``spark`` and return it."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Shared folder for written tables and streaming checkpoints.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint directory already set
    on the context).  Only a local-mode session with neither set gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="staylake-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
