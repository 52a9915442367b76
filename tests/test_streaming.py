"""Streaming intake resumes from its checkpoint without loss or duplicates and equals the batch result."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from intakeflow.operators.merge import read_current
from intakeflow.operators.triage import materialize, triage_applications
from intakeflow.sources.tables import read_requests, read_table
from intakeflow.streaming.calls import stream_alerts, stream_call_counters, stream_reply_reconcile
from intakeflow.streaming.intake import STAGE_COUNTS_SCHEMA, TRIAGE_COLUMNS, read_intake_output, start_intake, start_stage_counts, stream_intake, stream_triage_counts, triaged_stream


def _split_log(spark, source_dir: str, target_dir: str, parts: int) -> list[str]:
    """Write the intake log as ``parts`` folders of files in stored order, repeated deliveries included."""
    log = read_table(spark, source_dir, "intake_requests")
    bounds = log.select(F.percentile_approx("logged_at", [i / parts for i in range(1, parts)], 1000).alias("b")).first().b
    folders = []
    edges = [None, *bounds, None]
    for i in range(parts):
        piece = log
        if edges[i] is not None:
            piece = piece.where(F.col("logged_at") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            piece = piece.where(F.col("logged_at") <= F.lit(edges[i + 1]))
        folder = f"{target_dir}/part{i}"
        piece.coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _move_in(spark, folder: str, table_dir: str) -> None:
    """Copy one part's file into the streamed table folder (a new file arriving)."""
    spark.read.parquet(folder).coalesce(1).write.mode("append").parquet(table_dir)


def test_stream_intake_resumes_exactly(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = _split_log(spark, tables, f"{work}/parts", 3)
    streamed_tables = f"{work}/tables"
    table_dir = f"{streamed_tables}/intake_requests.parquet"
    _move_in(spark, parts[0], table_dir)
    _move_in(spark, parts[1], table_dir)
    start_intake(triaged_stream(spark, streamed_tables), f"{work}/out", f"{work}/ck").awaitTermination()
    first = read_intake_output(spark, f"{work}/out").count()
    _move_in(spark, parts[2], table_dir)
    # A copy of a delivery from the first files arrives again in a later file.
    _move_in(spark, parts[0], table_dir)
    start_intake(triaged_stream(spark, streamed_tables), f"{work}/out", f"{work}/ck").awaitTermination()
    got = read_intake_output(spark, f"{work}/out")
    want = materialize(triage_applications(read_requests(spark, tables, "intake_requests"))).select(*TRIAGE_COLUMNS)
    assert 0 < first < want.count()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_stage_counts_resume(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = _split_log(spark, tables, f"{work}/parts", 2)
    streamed_tables = f"{work}/tables"
    table_dir = f"{streamed_tables}/intake_requests.parquet"
    _move_in(spark, parts[0], table_dir)
    start_stage_counts(triaged_stream(spark, streamed_tables), f"{work}/counts", f"{work}/ck").awaitTermination()
    early = {(r.operation, r.stage): r.requests for r in read_current(spark, f"{work}/counts", STAGE_COUNTS_SCHEMA).collect()}
    _move_in(spark, parts[1], table_dir)
    _move_in(spark, parts[0], table_dir)
    start_stage_counts(triaged_stream(spark, streamed_tables), f"{work}/counts", f"{work}/ck").awaitTermination()
    final = {(r.operation, r.stage): r.requests for r in read_current(spark, f"{work}/counts", STAGE_COUNTS_SCHEMA).collect()}
    log = materialize(triage_applications(read_requests(spark, tables, "intake_requests")))
    want = {(r.operation, r.stage): r["count"] for r in log.groupBy("operation", "stage").count().collect()}
    assert final == want
    assert all(early[k] <= final[k] for k in early)


@pytest.mark.parametrize("job", [stream_intake, stream_triage_counts, stream_reply_reconcile, stream_call_counters, stream_alerts])
def test_a_second_run_in_the_same_folder_changes_nothing(spark, data_dir, job):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    first = sorted(map(str, job(spark, f"{data_dir}/sf0.001", out).collect()))
    assert first and first == sorted(map(str, job(spark, f"{data_dir}/sf0.001", out).collect()))
