"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from intakeflow.session import run_dir


def small_batches(spark: SparkSession) -> SparkSession:
    """Have texts reach Python workers a few megabytes at a time, so that long texts do not fill an executor."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")
    return spark


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the cluster's shared work folder and read it back.

    Cuts the lineage: the rows survive the loss of executors and are computed
    once for all their readers.
    """
    path = run_dir(small_batches(df.sparkSession), name)
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
