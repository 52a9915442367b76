"""Inputs shared by the jobs: deduplicated logs, the triaged intake log and the settled calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.operators.reconcile import call_requests, settle_calls
from intakeflow.operators.triage import materialize, triage_applications
from intakeflow.session import configure
from intakeflow.sources.tables import distinct_by_request, read_requests, read_table


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` when it has fewer input splits than the cluster has cores.

    A large log arrives in many file splits and is left as it is; a few large
    files would otherwise leave most cores idle during the costly row-wise
    steps.  Partitioning by ``key`` lets the later removal of repeated
    deliveries reuse it instead of shuffling again.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


def intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_requests(spark, tables_dir, "intake_requests")


def raw_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intake log as stored, repeated deliveries included.

    Copies of a delivery are identical, so any per-row result is the same for
    each copy: jobs compute on the raw rows and remove copies afterwards, and
    only their narrow results cross the network, never the bodies.
    """
    configure(spark)
    return spread(read_table(spark, tables_dir, "intake_requests"), "request_id")


# Triaged columns a call needs.
CALL_INPUT = ["request_id", "operation", "received_at", "stage", "nino"]


def triaged(
    spark: SparkSession,
    tables_dir: str,
    validate: bool = True,
    columns: list[str] | None = None,
    derived: dict[str, Column] | None = None,
    operation: str | None = None,
) -> DataFrame:
    """The intake log triaged once and stored, one row per request_id.

    ``columns`` names the triaged columns the caller reads (request_id is
    always kept); only those are shuffled and stored, so raw bodies cross the
    network only when asked for.  ``derived`` adds columns worked out from the
    triaged ones, so that what they summarise need not be stored.  With
    ``operation`` only requests of that kind are read.
    """
    raw = raw_intake(spark, tables_dir)
    log = triage_applications(raw.where(F.col("operation") == operation) if operation else raw, validate=validate)
    if derived:
        log = log.withColumns(derived)
    if columns:
        log = log.select(*dict.fromkeys(["request_id", *columns]))
    return materialize(distinct_by_request(log))


def replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_requests(spark, tables_dir, "replies")


def reply_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reply log as stored, repeated deliveries included, for settling calls."""
    configure(spark)
    return read_table(spark, tables_dir, "replies")


def queries_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_requests(spark, tables_dir, "account_queries")


def checks_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_requests(spark, tables_dir, "claimant_checks")


def extract(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, name)


def call_table(triaged_log: DataFrame, queries: DataFrame, checks: DataFrame) -> DataFrame:
    """Every outgoing call: accepted create and update requests, every account query and claimant check."""
    accepted = triaged_log.where(F.col("stage") == "accepted")
    return (
        call_requests(accepted)
        .unionByName(call_requests(queries, "query_account"))
        .unionByName(call_requests(checks, "claimant_check"))
    )


def settled_operation(spark: SparkSession, tables_dir: str, operation: str) -> DataFrame:
    """The calls of one operation settled against their replies, from the logs of that operation alone."""
    if operation == "query_account":
        calls = call_requests(queries_log(spark, tables_dir), operation)
    elif operation == "claimant_check":
        calls = call_requests(checks_log(spark, tables_dir), operation)
    else:
        calls = call_requests(triaged(spark, tables_dir, columns=CALL_INPUT, operation=operation).where(F.col("stage") == "accepted"))
    return settle_calls(calls, reply_deliveries(spark, tables_dir))


def settled_calls(spark: SparkSession, tables_dir: str, triaged_log: DataFrame | None = None) -> DataFrame:
    """All calls settled against their replies.

    Nothing is worked out or moved but the columns that the caller selects; a
    caller that reads them several times stores them first.
    """
    log = triaged_log if triaged_log is not None else triaged(spark, tables_dir, columns=CALL_INPUT)
    calls = call_table(log, queries_log(spark, tables_dir), checks_log(spark, tables_dir))
    return settle_calls(calls, reply_deliveries(spark, tables_dir))
