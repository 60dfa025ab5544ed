"""Session settings and storage locations shared by all jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Event times are UTC instants, so day boundaries
# must not follow the host's zone; JSON decoding keeps the good fields of a
# message when one field is malformed, or holds a name twice; adaptive execution re-plans shuffles
# and splits skewed partitions at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.json.enablePartialResults": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job state: the session's checkpoint directory.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or set
    with ``SparkContext.setCheckpointDir``), which every executor can reach.
    Only when none is configured, a fresh folder under the warehouse, which
    executors reach too, is registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/netpulse-work-{uuid.uuid4().hex}"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work directory for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
