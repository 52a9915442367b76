"""A log in many files takes a stream no more micro-batches than one in a single file; on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import pytest

from intakeflow.schemas import TABLES
from intakeflow.session import configure
from intakeflow.streaming.calls import stream_alerts, stream_call_counters, stream_reply_reconcile
from intakeflow.streaming.intake import stream_intake, stream_triage_counts
from intakeflow.streaming.lookup import stream_lookup_accounts
from intakeflow.streaming.overdue import stream_overdue_replies
from intakeflow.streaming.sources import read_stream

FILES = 3


@pytest.fixture(scope="module")
def tables(spark) -> str:
    """Each log in three files of one row: rejected applications, answered account queries, unanswered claimant checks."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(FILES):
        at = dt.datetime(2024, 1, 1 + i)
        nino = f"AA00000{i}A"
        rows = {
            "intake_requests": (i, at, at, "create_account", None, "{}"),
            "account_queries": (10 + i, at, at, None, "account", [("nino", [nino])]),
            "claimant_checks": (20 + i, at, at, nino, None, 1.0),
            "replies": (10 + i, 200, None, None, 5),
            "reply_log": (10 + i, at, 200, None, None, 5),
            "account_versions": (i, nino, at, False, str(i), 1.0, None, None),
        }
        for name, row in rows.items():
            spark.createDataFrame([row], TABLES[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job, rows", [(stream_intake, 3), (stream_triage_counts, 1), (stream_alerts, 1), (stream_lookup_accounts, 3), (stream_reply_reconcile, 6), (stream_call_counters, 2), (stream_overdue_replies, 3)])
def test_a_run_takes_all_new_files_in_one_micro_batch(spark, tables, job, rows):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert job(spark, tables, out).count() == rows
    assert len(glob.glob(f"{out}/checkpoint/commits/[0-9]*")) == 1


def test_a_reply_in_time_counts_in_whatever_order_new_files_are_read(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = dt.datetime(2024, 1, 1)

    def add(name: str, *row) -> None:
        spark.createDataFrame([row] if row else [], TABLES[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

    add("intake_requests")
    add("claimant_checks")
    add("account_queries", 1, at, at, None, "account", None)
    for request, days in ((8, 2), (9, 1), (1, 0)):  # the newest replies come first
        add("reply_log", request, at + dt.timedelta(days=days), 200, None, None, 5)
    assert stream_overdue_replies(spark, folder).count() == 0


def test_a_micro_batch_has_more_splits_than_cores(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files, splits = 2 * spark.sparkContext.defaultParallelism, []
    rows = spark.createDataFrame([(i, 200, None, None, 5) for i in range(files)], TABLES["replies"])
    rows.repartitionByRange(files, "request_id").write.parquet(f"{folder}/replies.parquet")
    stream = read_stream(configure(spark), folder, "replies").writeStream.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True)
    stream.foreachBatch(lambda batch, _: splits.append(batch.rdd.getNumPartitions())).start().awaitTermination()
    assert splits == [files]
