"""Streaming watch for calls that got no reply in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.operators.merge import committed_versions
from intakeflow.operators.pairing import LOGGED_CALL, pair
from intakeflow.session import run_dir
from intakeflow.streaming.sources import read_stream
from intakeflow.streaming.waiting import arrival_stream, call_stream, keep_waiting, read_waiting

TIMEOUT = "60 seconds"
CALL = "call STRUCT<operation: STRING, received_at: TIMESTAMP>"
WAITING_SCHEMA = f"request_id BIGINT, {CALL}, reply STRUCT<logged_at: TIMESTAMP>, reported BOOLEAN, overdue BOOLEAN"
OVERDUE_SCHEMA = "request_id BIGINT, operation STRING, received_at TIMESTAMP"


def stream_overdue_replies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Calls for which no reply was logged within 60 seconds, whether one came later or never.

    A call is reported when its late reply is read, or when the reply log has
    been read past its deadline without one, and stays in the table
    ``overdue``.  Calls whose deadline the log has not reached yet are returned
    too, as if no more replies came, but kept out of that table.  A reply that
    is read before its call waits for it.  ``out_dir`` names the folder of an
    earlier run to go on with.
    """
    out = out_dir or run_dir(spark, "stream_overdue_replies")
    replies = read_stream(spark, tables_dir, "reply_log").select("request_id", "logged_at")
    arrived = arrival_stream(call_stream(spark, tables_dir), replies, call_columns=LOGGED_CALL, reply_columns=("logged_at",))
    deadline = F.col("call.received_at") + F.expr(f"interval {TIMEOUT}")

    def judge(rows: DataFrame, batch_id: int) -> DataFrame:
        """Rows that wait, and those found overdue; calls answered in time go."""
        read_until = spark.read.parquet(f"{out}/read_until/v={batch_id - 1}").first()[0] if batch_id else None
        if "reported" not in rows.columns:
            rows = rows.withColumn("reported", F.lit(False))
        paired = pair(rows.drop("overdue"), reported=F.coalesce(F.max("reported"), F.lit(False)))
        passed = F.lit(read_until).cast("timestamp") > deadline
        late = F.when(F.col("reply").isNull(), passed).otherwise(F.col("reply.logged_at") > deadline)
        judged = paired.withColumn("overdue", ~F.col("reported") & F.coalesce(late, F.lit(False)))
        return judged.withColumn("reported", F.col("reported") | F.col("overdue")).where("waiting = 1 or overdue")

    def report(version: DataFrame, batch_id: int) -> None:
        version.where("overdue").select("request_id", "call.*").write.mode("overwrite").parquet(f"{out}/overdue/v={batch_id}")
        read = version.select(F.col("reply.logged_at").alias("read_until"))
        if batch_id:
            read = read.union(spark.read.parquet(f"{out}/read_until/v={batch_id - 1}"))
        read.agg(F.max("read_until").alias("read_until")).write.mode("overwrite").parquet(f"{out}/read_until/v={batch_id}")

    keep_waiting(arrived, f"{out}/calls", f"{out}/checkpoint", judge, report).awaitTermination()
    _, waiting = read_waiting(spark, f"{out}/calls", WAITING_SCHEMA)
    still_open = waiting.where(F.col("call").isNotNull() & ~F.col("reported")).select("request_id", "call.*")
    if not committed_versions(spark, f"{out}/overdue"):
        return still_open
    return spark.read.schema(OVERDUE_SCHEMA).parquet(f"{out}/overdue/v=*").union(still_open)
