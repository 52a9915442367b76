"""The Spark call log agrees row by row with a plain-Python restatement of triage and the reply decision tables."""

from __future__ import annotations

import datetime as dt

import pytest

from intakeflow.plans import inputs
from intakeflow.sources.tables import read_requests
from tests import bruteforce as bf


def _utc_day(ts: dt.datetime) -> dt.date:
    if ts.tzinfo is None:
        ts = ts.astimezone()
    return ts.astimezone(dt.timezone.utc).date()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_call_log_matches_bruteforce(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    replies = {r.request_id: (r.status, r.body, r.exception, r.elapsed_ns) for r in read_requests(spark, tables, "replies").collect()}
    expected = {}
    for r in read_requests(spark, tables, "intake_requests").collect():
        stage, _ = bf.triage(r.body, _utc_day(r.received_at))
        if stage == "accepted":
            expected[r.request_id] = r.operation
    for r in read_requests(spark, tables, "account_queries").select("request_id").collect():
        expected[r.request_id] = "query_account"
    for r in read_requests(spark, tables, "claimant_checks").select("request_id").collect():
        expected[r.request_id] = "claimant_check"
    want = {}
    for rid, op in expected.items():
        reply = replies.get(rid)
        status, counted, alert = bf.settle(op, reply)
        want[rid] = (op, status, counted, alert, reply[3] if reply else None)
    got = {
        r.request_id: (r.operation, r.out_status, r.counted_error, r.alert, r.elapsed_ns)
        for r in inputs.settled_calls(spark, tables).collect()
    }
    assert set(got) == set(want)
    bad = {rid: (got[rid], want[rid]) for rid in want if got[rid] != want[rid]}
    assert not bad, list(bad.items())[:5]
