"""Read the logs and extracts with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from intakeflow.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def distinct_by_request(df: DataFrame) -> DataFrame:
    """One row per request_id.

    Rows of a log that share a request_id are copies of one delivery, so any of
    them stands for all.  The aggregation combines copies map-side before the
    shuffle, so a request_id repeated many times does not load one task.
    """
    return df.dropDuplicates(["request_id"])


def read_requests(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A request log or the reply log with repeated deliveries removed."""
    return distinct_by_request(read_table(spark, tables_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()
