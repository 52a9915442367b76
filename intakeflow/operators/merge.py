"""Keyed merges into tables kept as immutable versions on the shared folder.

A merge reads the newest committed version, combines it with the incoming
rows by key and writes the next version; a version counts only once Spark's
write has committed it (its _SUCCESS marker exists), so a stopped load is
simply run again.  Merging rows that are already in the table writes an
identical version, so reruns change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``; none if it does not exist."""
    root, fs = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []


def _versions(spark: SparkSession, table_dir: str) -> dict[int, bool]:
    """Version numbers in ``table_dir``, and whether the write of each completed."""
    versions = {}
    for name in folders(spark, table_dir):
        if name.startswith("v=") and name[2:].isdigit():
            marker, fs = _fs(spark, f"{table_dir}/{name}/_SUCCESS")
            versions[int(name[2:])] = fs.exists(marker)
    return versions


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers of ``table_dir`` whose write completed."""
    return sorted(v for v, complete in _versions(spark, table_dir).items() if complete)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written itself and no longer needs."""
    folder, fs = _fs(spark, path)
    fs.delete(folder, True)


def read_current(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The newest committed version of the table, or an empty table of ``schema``."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir}/v={versions[-1]}")


def next_version(spark: SparkSession, *table_dirs: str) -> int:
    """A number that no version of these tables has, complete or not."""
    return max((v for table_dir in table_dirs for v in _versions(spark, table_dir)), default=-1) + 1


def commit(df: DataFrame, table_dir: str) -> DataFrame:
    """Write ``df`` as the next version of the table and return the stored rows.

    What a stopped load has left is passed over, not removed.
    """
    spark = df.sparkSession
    target = f"{table_dir}/v={next_version(spark, table_dir)}"
    df.write.mode("error").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def upsert(current: DataFrame, incoming: DataFrame, key: list[str], priority: Column | None = None) -> DataFrame:
    """One row per key from the current rows and the incoming ones.

    Without ``priority`` a key already in the table keeps its row and new
    keys are inserted.  With it, the row with the greatest priority wins
    (ties keep the current row).  Rows are chosen with a grouped max, which
    combines map-side, so a key with many incoming rows does not load one task.
    """
    columns = current.columns
    rank = priority if priority is not None else F.lit(0)
    tagged = current.select(*columns, F.lit(1).alias("_current")).unionByName(
        incoming.select(*columns, F.lit(0).alias("_current"))
    )
    tagged = tagged.withColumn("_rank", F.struct(rank.alias("p"), F.col("_current").alias("c")))
    values = [c for c in columns if c not in key]
    picked = tagged.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("_rank")).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*columns)
