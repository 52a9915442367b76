"""The command-line runner lists the jobs and stores a job's result."""

from __future__ import annotations

import tempfile

from intakeflow.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "triage_stage_counts" in listed and "stream_intake" in listed and "call_log_job" in listed
    assert not any(name.endswith("_stream") for name in listed)
    assert set(listed) == set(jobs())


def test_runs_a_job(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/stage_counts"
    assert main(["triage_stage_counts", f"{data_dir}/sf0.001", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert sum(r.requests for r in rows) == spark.read.parquet(f"{data_dir}/sf0.001/intake_requests.parquet").select("request_id").distinct().count()


def test_rejects_unknown_job():
    assert main(["no_such_job", "/nowhere", "/nowhere/out"]) == 2
