"""Streaming intake: triage requests as they arrive and keep running stage counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intakeflow.operators.merge import commit, read_current
from intakeflow.operators.triage import triage_applications
from intakeflow.session import configure, run_dir
from intakeflow.streaming.sources import distinct_deliveries, read_stream

TRIAGE_COLUMNS = ["request_id", "operation", "stage", "error_message", "error_detail", "nino"]
STAGE_COUNTS_SCHEMA = "operation STRING, stage STRING, requests BIGINT"


def triaged_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The intake log as a stream of triaged requests, each request once.

    Birth dates are judged against the UTC date of ``received_at``, so a late
    row gets the same result as an on-time one.
    """
    configure(spark)
    requests = distinct_deliveries(read_stream(spark, tables_dir, "intake_requests", files_per_batch))
    return triage_applications(requests)


def start_intake(triaged: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's accepted rows to ``out_dir/accepted`` and the rest to ``out_dir/quarantine``.

    Each batch goes to folders named by its batch id and replaces them when
    the batch is replayed after a failure, so a restart neither loses nor
    repeats rows.  Quarantined rows are partitioned by stage.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*TRIAGE_COLUMNS).persist()
        try:
            rows.where(F.col("stage") == "accepted").write.mode("overwrite").parquet(f"{out_dir}/accepted/batch_id={batch_id}")
            rows.where(F.col("stage") != "accepted").write.mode("overwrite").partitionBy("stage").parquet(
                f"{out_dir}/quarantine/batch_id={batch_id}"
            )
        finally:
            rows.unpersist()

    writer = triaged.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_intake_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the streaming intake has written: accepted and quarantined rows."""
    accepted = spark.read.parquet(f"{out_dir}/accepted").select(*TRIAGE_COLUMNS)
    quarantined = spark.read.option("basePath", f"{out_dir}/quarantine").parquet(f"{out_dir}/quarantine/*").select(*TRIAGE_COLUMNS)
    return accepted.unionByName(quarantined)


def stream_intake(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the streaming intake over what is new in the log and return all it has written.

    ``out_dir`` names the folder of an earlier run to go on with.
    """
    out = out_dir or run_dir(spark, "stream_intake")
    query = start_intake(triaged_stream(spark, tables_dir), f"{out}/tables", f"{out}/checkpoint")
    query.awaitTermination()
    return read_intake_output(spark, f"{out}/tables")


def start_stage_counts(triaged: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep running request counts per operation and stage; each batch publishes the complete table as a new version.

    Counts live in the checkpointed aggregation state, so a restart resumes
    without counting a request twice.
    """
    counts = triaged.groupBy("operation", "stage").agg(F.count(F.lit(1)).alias("requests"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        commit(batch, out_dir)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_triage_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running stage counts over the whole intake log, read back from the published table.

    ``out_dir`` names the folder of an earlier run to go on with.
    """
    out = out_dir or run_dir(spark, "stream_triage_counts")
    query = start_stage_counts(triaged_stream(spark, tables_dir), f"{out}/counts", f"{out}/checkpoint")
    query.awaitTermination()
    return read_current(spark, f"{out}/counts", STAGE_COUNTS_SCHEMA)
