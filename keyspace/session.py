"""Session settings and shared storage locations.

Jobs that store intermediate tables (filters, quarantines, stream outputs and
checkpoints) put them under the shared folder the cluster names in
``spark.checkpoint.dir``; they never fall back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, and Arrow batches for the Python helpers.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "keyspace",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables of this cluster."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs that store tables need a shared folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
