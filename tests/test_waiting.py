"""Calls, replies, queries and extract changes that come late, in either order and in many pieces."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from intakeflow.plans import calls, nightly
from intakeflow.sources.tables import read_table, table_path
from intakeflow.streaming.calls import stream_alerts, stream_call_counters, stream_reply_reconcile
from intakeflow.streaming.lookup import stream_lookup_accounts
from intakeflow.streaming.overdue import stream_overdue_replies

LOGS = ("intake_requests", "account_queries", "claimant_checks", "replies", "reply_log", "account_versions")


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _arrive(spark, source: str, target: str, name: str, start: float, stop: float) -> None:
    """Add the rows of a log between two shares of its length to the log in ``target``, as one file, in stored order."""
    rows = spark.read.parquet(table_path(source, name))
    n = rows.count()
    numbered = rows.coalesce(1).withColumn("_n", F.monotonically_increasing_id())
    part = numbered.where((F.col("_n") >= int(start * n)) & (F.col("_n") < int(stop * n))).drop("_n")
    part.write.mode("append").parquet(table_path(target, name))


def _rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


def _overdue(spark, tables: str) -> list[tuple]:
    logged = {r.request_id: r.logged_at for r in read_table(spark, tables, "reply_log").collect()}
    limit = dt.timedelta(seconds=60)
    return sorted(
        (r.request_id, r.operation, r.received_at)
        for r in calls.call_log_job(spark, tables).collect()
        if not (r.request_id in logged and logged[r.request_id] <= r.received_at + limit)
    )


def _answers(spark, tables: str) -> set[tuple]:
    versions: dict[str, list] = {}
    for v in read_table(spark, tables, "account_versions").collect():
        versions.setdefault(v.nino, []).append(v)
    received = {r.request_id: r.received_at for r in read_table(spark, tables, "account_queries").collect()}
    found = set()
    for q in calls.lookup_accounts(spark, tables).collect():
        past = [v for v in versions.get(q.nino, []) if v.changed_at <= received[q.request_id]]
        v = max(past, key=lambda v: (v.changed_at, v.version_id), default=None)
        there = v is not None and not v.removed
        found.add((q.request_id, q.resource, q.nino, there, *((v.account_number, v.balance, v.closed_on) if there else (None, None, None))))
    return found


# The share of each log that has arrived after each run, in the order of LOGS: replies first, then requests first.
PACES = [(0.2, 0.9, 0.1, 0.8, 0.7, 0.2), (0.9, 0.9, 0.3, 0.8, 0.8, 0.9), (1.0, 1.0, 1.0, 1.0, 1.0, 1.0)]


def test_streams_cut_into_uneven_pieces_end_as_the_whole_tables_do(spark, data_dir):
    source, target, out = f"{data_dir}/sf0.001", _folder(), _folder()
    before = (0.0,) * len(LOGS)
    settled: set[str] = set()
    overdue: set[tuple] = set()
    for pace in PACES:
        for name, start, stop in zip(LOGS, before, pace):
            if stop > start:
                _arrive(spark, source, target, name, start, stop)
        _arrive(spark, source, target, "replies", 0.0, 0.1)  # delivered again
        _arrive(spark, source, target, "account_queries", 0.0, 0.1)
        before = pace
        log = _rows(stream_reply_reconcile(spark, target, f"{out}/log"))
        assert settled <= set(log)  # a settled call never changes
        settled = {r for r in log if "elapsed_ns=None" not in r}
        late = stream_overdue_replies(spark, target, f"{out}/late").collect()
        written = {tuple(r) for r in spark.read.parquet(*glob.glob(f"{out}/late/overdue/v=*")).collect()}
        assert overdue <= written <= {tuple(r) for r in late}
        overdue = written
        answers = stream_lookup_accounts(spark, target, f"{out}/answers").collect()
        alerts = _rows(stream_alerts(spark, target, f"{out}/alerts"))
        counters = stream_call_counters(spark, target, f"{out}/counters").collect()
    assert log == _rows(calls.call_log_job(spark, source))
    assert sorted(tuple(r) for r in late) == _overdue(spark, source)
    assert len(answers) == len(_answers(spark, source)) and {tuple(r) for r in answers} == _answers(spark, source)
    assert alerts == _rows(calls.alert_summary(spark, source))
    assert {r.operation: r.calls for r in counters} == Counter(r.operation for r in calls.call_log_job(spark, source).collect())


def _expected_report(spark, tables: str) -> list[tuple]:
    """One load after the other, in plain Python."""
    stages = {r.request_id: r.stage for r in calls.inputs.triaged(spark, tables, columns=["stage"]).collect()}
    requests = {}
    for name in ("intake_requests", "account_queries", "claimant_checks"):
        requests |= {r.request_id: r.logged_at.date() for r in read_table(spark, tables, name).select("request_id", "logged_at").collect()}
    replies = {r.request_id: r.logged_at.date() for r in read_table(spark, tables, "reply_log").select("request_id", "logged_at").collect()}
    report, waiting = [], set()
    for day in sorted({*requests.values(), *replies.values()}):
        new = {r for r, d in requests.items() if d == day}
        rejected = {r for r in new if stages.get(r, "accepted") != "accepted"}
        waiting |= new - rejected
        settled = {r for r in waiting if r in replies and replies[r] <= day}
        waiting -= settled
        report.append((day, len(new), len(rejected), len(new) - len(rejected), len(settled), len(waiting)))
    return report


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nightly_load_equals_one_load_a_day(spark, data_dir, folder):
    tables, out = f"{data_dir}/{folder}", _folder() + "/tables"
    report = sorted(tuple(r) for r in nightly.nightly_load_job(spark, tables, out).collect())
    assert report == _expected_report(spark, tables)
    if folder != "odd":  # whose two reply logs differ
        assert _rows(nightly.loaded_calls(spark, out)) == _rows(calls.call_log_job(spark, tables))
    assert report == sorted(tuple(r) for r in nightly.nightly_load_job(spark, tables, out).collect())
    accepted = calls.inputs.triaged(spark, tables, columns=["stage"]).where("stage = 'accepted'").count()
    assert spark.read.text(f"{out}/submissions").count() == accepted


def test_a_nightly_load_can_stop_before_any_write_and_be_run_again(spark, data_dir, monkeypatch):
    source, target, out = f"{data_dir}/sf0.001", _folder(), _folder() + "/tables"
    names = ("intake_requests", "account_queries", "claimant_checks", "reply_log")
    middle = F.lit("2024-07-01").cast("timestamp")
    for part in (F.col("logged_at") < middle, F.col("logged_at") >= middle):
        for name in names:
            spark.read.parquet(table_path(source, name)).where(part).write.mode("append").parquet(table_path(target, name))
        for writer, stop_at in (("text", 1), ("parquet", 1), ("parquet", 2), ("parquet", 3)):
            write, count = getattr(DataFrameWriter, writer), [0]

            def stopping(self, path, *args, **kwargs):
                count[0] += path.startswith(out)
                if path.startswith(out) and count[0] == stop_at:
                    raise InterruptedError
                return write(self, path, *args, **kwargs)

            before = _rows(nightly.load_report(spark, out)), _rows(nightly.loaded_calls(spark, out))
            with monkeypatch.context() as patched:
                patched.setattr(DataFrameWriter, writer, stopping)
                with pytest.raises(InterruptedError):
                    nightly.load_new_days(spark, out, target)
            assert before == (_rows(nightly.load_report(spark, out)), _rows(nightly.loaded_calls(spark, out)))
        nightly.load_new_days(spark, out, target)
    assert sorted(tuple(r) for r in nightly.load_report(spark, out).collect()) == _expected_report(spark, source)
