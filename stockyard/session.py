"""Session settings and shared working folders.

The warehouse needs a handful of run-time settings (UTC session clock, ANSI
casts so that bad input fails loudly, adaptive execution). ``configure`` sets
them on an existing session; it never creates one, so the caller's cluster
settings stay in charge.

Jobs that write tables put them in the shared folder the cluster names in
``spark.checkpoint.dir``. Nothing is written to a machine-local folder unless
that is what the setting points at.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partition values such as logical dates stay text when a table is read back.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    # A task that writes a few logical dates keeps a file open for each instead of sorting all its rows by date.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the run-time settings the warehouse relies on."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    Raises when the session names none: a job that writes needs a folder every
    executor can reach, and guessing a local one would break on a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder and return it."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/stockyard/{name}-{uuid.uuid4().hex[:12]}"
