"""Plan shape: the intake operators run in one stage without Python, and reports keep scans pruned."""

from __future__ import annotations
from intakeflow.operators.triage import triage_applications
from intakeflow.operators.validate import check_birth_dates, validate_contract
from intakeflow.plans import calls, intake

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_have_no_python(spark, small_tables):
    for fn in (intake.triage_stage_counts, calls.call_metrics, calls.slowest_calls, calls.lookup_accounts, calls.nino_activity):
        plan = _plan(fn(spark, small_tables))
        assert not any(node in plan for node in PYTHON_NODES), fn.__name__


def test_scans_read_only_needed_columns(spark, small_tables):
    plan = _plan(calls.lookup_accounts(spark, small_tables))
    assert "ReadSchema: struct<nino:string,account_number:string,closed_on:date,balance:double>" in plan
    plan = _plan(calls.duplicate_deliveries(spark, small_tables))
    assert "body" not in plan
