"""Unknown keys per object, submission files, late streamed requests and the work folder, on rows made up for the tests."""

from __future__ import annotations

import datetime
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from intakeflow.plans import intake
from intakeflow.schemas import TABLES
from intakeflow.session import run_dir
from intakeflow.streaming.intake import read_intake_output, start_intake, triaged_stream


def _log(spark, folder: str, rows: list[tuple[int, int, str]]) -> None:
    """Append requests (id, day of the year received, body) to an intake log."""
    first = datetime.datetime(2024, 1, 1)
    full = [(i, first + datetime.timedelta(days=day), first + datetime.timedelta(days=day), "create_account", None, body) for i, day, body in rows]
    spark.createDataFrame(full, TABLES["intake_requests"]).coalesce(1).write.mode("append").parquet(f"{folder}/intake_requests.parquet")


def test_unknown_keys_carry_the_name_of_their_object(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    body = {"colour": 1, "shape": 2, "contactDetails": {"planet": 3}, "nbaDetails": {"branch": 4}}
    _log(spark, folder, [(1, 5, json.dumps(body)), (2, 5, json.dumps({"colour": 9}))])
    got = {(r.object, r.key): r.requests for r in intake.extra_key_counts(spark, folder).collect()}
    assert got == {("$", "colour"): 2, ("$", "shape"): 1, ("contactDetails", "planet"): 1, ("nbaDetails", "branch"): 1}


def test_submission_files_hold_the_records_themselves(spark, small_tables, monkeypatch):
    folders = []
    monkeypatch.setattr(intake, "run_dir", lambda s, job: folders.append(run_dir(s, job)) or folders[-1])
    rows = intake.export_submissions(spark, small_tables).collect()
    lines = [r.value for r in spark.read.text(f"{folders[-1]}/records").collect()]
    assert sorted(lines) == sorted(r.payload_json for r in rows)
    assert all("nino" in json.loads(line) for line in lines)


def test_a_stream_keeps_requests_much_older_than_the_newest(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _log(spark, folder, [(1, 200, "{}"), (2, 201, "{}")])
    start_intake(triaged_stream(spark, folder), f"{folder}/out", f"{folder}/ck").awaitTermination()
    _log(spark, folder, [(3, 150, "{}"), (1, 200, "{}")])
    start_intake(triaged_stream(spark, folder), f"{folder}/out", f"{folder}/ck").awaitTermination()
    assert sorted(r.request_id for r in read_intake_output(spark, f"{folder}/out").select(F.col("request_id")).collect()) == [1, 2, 3]


def test_jobs_refuse_to_run_without_a_shared_folder():
    class Bare:
        conf = {}
        sparkContext = type("Context", (), {"getCheckpointDir": staticmethod(lambda: None)})

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        run_dir(Bare, "any")
