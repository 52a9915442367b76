"""Read the logs as streams, in stored order, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from intakeflow.schemas import TABLES
from intakeflow.sources.tables import is_directory, table_path


def read_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` as a stream of its files; each micro-batch takes all new ones, or ``files_per_batch`` of them.

    Every micro-batch goes through the state and the waiting rows once, so with
    a fixed number of files for each the work would grow with the square of the
    log's length.  A table stored as a folder of files streams that folder; a
    table stored as one file streams the tables folder filtered to that file
    name.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def distinct_deliveries(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a request across micro-batches.

    The state holds every request_id seen, and no watermark: a request counts
    however late it arrives, for example when an older log is streamed after a
    newer one.  Long-lived streams should keep it in the RocksDB state store.
    """
    return stream.dropDuplicates(["request_id"])
