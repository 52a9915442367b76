"""Session settings the intake jobs rely on, and where jobs write their output."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every intake job needs:
# - all dates and hours are UTC dates and hours;
# - a JSON object that repeats a key keeps the last value, as common JSON readers do;
# - adaptive execution re-plans joins at runtime and splits skewed partitions
#   (one monitoring NINO takes a large share of the traffic);
# - the JVM never compiles a method of over 8000 bytes to machine code, so Spark
#   is told to split the long rules of triage into smaller ones.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Triage takes a core about a second for each stored megabyte.  With one split
# of a log for each core, as Spark plans by default, a single split more than
# there are cores doubles the time that a job takes.
SPLITS_PER_CORE = 4


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the intake jobs depend on to ``spark``."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    spark.conf.set("spark.sql.files.minPartitionNum", str(SPLITS_PER_CORE * spark.sparkContext.defaultParallelism))
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not spark.sparkContext.getCheckpointDir():
        if shared:
            spark.sparkContext.setCheckpointDir(shared)
        else:
            work_dir(spark)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job output, state and checkpoints.

    This is the cluster's ``spark.checkpoint.dir``.  It must be a folder every
    executor can reach (HDFS, object store); a machine-local folder would lose
    work when an executor is lost.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share; jobs store their tables there.")
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job`` under :func:`work_dir`."""
    return f"{work_dir(spark)}/intakeflow/{job}/{uuid.uuid4().hex}"
