"""Streams whose rows wait in a table until they can be settled, such as calls for their replies.

Every micro-batch writes one version of a table: the rows it settled, which
stay for good, and all that still wait, which the next version takes over.  A version is written whole or not at all and is written again when its
micro-batch is replayed, so a restart neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intakeflow.operators.merge import committed_versions, remove_own
from intakeflow.operators.pairing import arrivals, pair
from intakeflow.operators.reconcile import call_requests
from intakeflow.operators.triage import triage_applications
from intakeflow.session import configure
from intakeflow.streaming.sources import read_stream


def call_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests of the three logs as one stream of calls, repeated deliveries included.

    Intake requests are triaged on the way; a rejected one is no call and
    carries a null operation.
    """
    configure(spark)
    intake = triage_applications(read_stream(spark, tables_dir, "intake_requests"))
    intake = intake.withColumn("operation", F.when(F.col("stage") == "accepted", F.col("operation")))
    return (
        call_requests(intake)
        .unionByName(call_requests(read_stream(spark, tables_dir, "account_queries"), "query_account"))
        .unionByName(call_requests(read_stream(spark, tables_dir, "claimant_checks"), "claimant_check"))
    )


def arrival_stream(calls: DataFrame, replies: DataFrame, **columns) -> DataFrame:
    """Calls and replies as one stream, each once, however late a repeated delivery comes.

    The stream's own state holds a request id for every call and reply, and nothing else.
    """
    arrived = arrivals(calls, replies, **columns)
    return arrived.withColumn("is_reply", F.col("call").isNull()).dropDuplicates(["request_id", "is_reply"]).drop("is_reply")


def keep_waiting(
    arrived: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    finish: Callable[[DataFrame, int], DataFrame],
    after: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Put what arrives together with what waits, and write the outcome as a version of the table ``out_dir``.

    ``finish`` gets the new rows and those that waited, and returns the rows of
    the version with a column ``waiting``: 1 for rows that it wants to see
    again, 0 for those that are done.  ``after`` gets the version as it was
    stored.
    """
    own: set[int] = set()

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch
        if batch_id > 0:
            if batch_id - 1 not in committed_versions(spark, out_dir):
                raise FileNotFoundError(f"{out_dir}/v={batch_id - 1} is missing; the rows that wait in it would be lost")
            before = spark.read.parquet(f"{out_dir}/v={batch_id - 1}")
            rows = before.where(F.col("waiting") == 1).select(*[c for c in before.columns if c != "waiting"]).unionByName(batch, allowMissingColumns=True)
        finished = finish(rows, batch_id)
        finished.write.mode("overwrite").partitionBy("waiting").parquet(f"{out_dir}/v={batch_id}")
        own.add(batch_id)
        if after:
            after(spark.read.schema(finished.schema).parquet(f"{out_dir}/v={batch_id}"), batch_id)
        # The version before the last is taken over for good once this micro-batch has begun.
        if batch_id - 2 in own:
            remove_own(spark, f"{out_dir}/v={batch_id - 2}/waiting=1")

    return arrived.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def read_waiting(spark: SparkSession, out_dir: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """All settled rows of the table ``out_dir``, and those that wait in its newest version."""
    versions = committed_versions(spark, out_dir)
    if not versions:
        none = spark.createDataFrame([], schema)
        return none, none
    rows = spark.read.schema(f"{schema}, waiting INT, v INT").parquet(out_dir)
    columns = rows.columns[:-2]
    return rows.where("waiting = 0").select(*columns), rows.where((F.col("v") == versions[-1]) & (F.col("waiting") == 1)).select(*columns)
