"""Streaming call settlement: pair requests and replies as they arrive, count calls and alerts.

Requests and replies arrive in any order, a reply even days after its request.
Those that are not paired yet wait in a table (see
:mod:`intakeflow.streaming.waiting`); a call still waiting when all input is
read counts as one without a reply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.operators.merge import commit, committed_versions
from intakeflow.operators.pairing import logged_replies, pair, with_call_log
from intakeflow.operators.reconcile import CALL_LOG_COLUMNS, CALL_LOG_SCHEMA
from intakeflow.session import run_dir
from intakeflow.streaming.sources import read_stream
from intakeflow.streaming.waiting import arrival_stream, call_stream, keep_waiting, read_waiting


def settle_stream(spark: SparkSession, tables_dir: str, out: str, after=None) -> tuple[DataFrame, DataFrame]:
    """Settle what is new in the logs in the folder ``out``: all settled calls, and those that wait for a reply.

    ``after`` is called with each version of the table and its number.
    """
    arrived = arrival_stream(call_stream(spark, tables_dir), logged_replies(read_stream(spark, tables_dir, "replies")))
    query = keep_waiting(arrived, f"{out}/calls", f"{out}/checkpoint", lambda rows, _: with_call_log(pair(rows)), after)
    query.awaitTermination()
    settled, waiting = read_waiting(spark, f"{out}/calls", CALL_LOG_SCHEMA)
    return settled, waiting.where(F.col("operation").isNotNull())


def stream_reply_reconcile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Settle calls as requests and replies stream in; return them and, as "no reply", those still unanswered.

    ``out_dir`` names the folder of an earlier run to go on with.  A settled
    call is never changed.
    """
    settled, unanswered = settle_stream(spark, tables_dir, out_dir or run_dir(spark, "stream_reply_reconcile"))
    return settled.unionByName(unanswered).select(*CALL_LOG_COLUMNS)


def counter_merge() -> list:
    """How partial counters combine."""
    return [
        F.sum("calls").alias("calls"),
        F.sum("counted_errors").alias("counted_errors"),
        F.sum("total_elapsed_ns").alias("total_elapsed_ns"),
        F.max("max_elapsed_ns").alias("max_elapsed_ns"),
    ]


def call_counters(calls: DataFrame) -> DataFrame:
    """Calls, counted errors, total and longest elapsed time per operation."""
    return calls.groupBy("operation").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("counted_error")).alias("counted_errors"),
        F.sum("elapsed_ns").alias("total_elapsed_ns"),
        F.max("elapsed_ns").alias("max_elapsed_ns"),
    )


def alert_merge() -> list:
    """How partial alert counts combine."""
    return [F.sum("calls").alias("calls"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]


def alert_counts(calls: DataFrame) -> DataFrame:
    return calls.where(F.col("alert").isNotNull()).groupBy("alert").agg(
        F.count(F.lit(1)).alias("calls"), F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )


def _running(spark: SparkSession, tables_dir: str, out: str, summarise, keys: list[str], merge: list) -> DataFrame:
    """Add what is new in the input to the running totals in ``out``, and publish them with the calls left unanswered."""
    totals = f"{out}/totals"

    def fold(version: DataFrame, batch_id: int) -> None:
        fresh = summarise(version.where("waiting = 0"))
        if batch_id > 0:
            if batch_id - 1 not in committed_versions(spark, totals):
                raise FileNotFoundError(f"{totals}/v={batch_id - 1} is missing; without it the totals would start again from zero")
            fresh = spark.read.parquet(f"{totals}/v={batch_id - 1}").unionByName(fresh)
        fresh.groupBy(*keys).agg(*merge).write.mode("overwrite").parquet(f"{totals}/v={batch_id}")

    _, unanswered = settle_stream(spark, tables_dir, out, fold)
    combined = summarise(unanswered)
    versions = committed_versions(spark, totals)
    if versions:
        combined = combined.unionByName(spark.read.parquet(f"{totals}/v={versions[-1]}"))
    return commit(combined.groupBy(*keys).agg(*merge), f"{out}/published")


def stream_call_counters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running per-operation counters over the call stream, with unanswered calls settled at the end.

    ``out_dir`` names the folder of an earlier run to go on with.
    """
    out = out_dir or run_dir(spark, "stream_call_counters")
    return _running(spark, tables_dir, out, call_counters, ["operation"], counter_merge()).select(
        "operation", "calls", "counted_errors", F.col("total_elapsed_ns").cast("long").alias("total_elapsed_ns"), "max_elapsed_ns"
    )


def stream_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running alert counts over the call stream, with unanswered calls settled at the end.

    ``out_dir`` names the folder of an earlier run to go on with.
    """
    return _running(spark, tables_dir, out_dir or run_dir(spark, "stream_alerts"), alert_counts, ["alert"], alert_merge())
