"""The Spark triage, decoder and contract checks agree row by row with a plain-Python restatement."""

from __future__ import annotations

import datetime as dt

import pytest

from intakeflow.operators.ingest import ingest_applications
from intakeflow.operators.triage import materialize, triage_applications
from intakeflow.operators.validate import validate_contract
from intakeflow.sources.tables import read_requests
from tests import bruteforce as bf


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def intake_rows(spark, tables):
    rows = read_requests(spark, tables, "intake_requests").select("request_id", "received_at", "body").collect()
    return {r.request_id: r for r in rows}


def _utc_day(ts: dt.datetime) -> dt.date:
    if ts.tzinfo is None:
        ts = ts.astimezone()
    return ts.astimezone(dt.timezone.utc).date()


def test_triage_matches_bruteforce(spark, tables, intake_rows):
    got = {
        r.request_id: (r.stage, r.nino)
        for r in materialize(triage_applications(read_requests(spark, tables, "intake_requests")))
        .select("request_id", "stage", "nino")
        .collect()
    }
    expected = {rid: bf.triage(r.body, _utc_day(r.received_at)) for rid, r in intake_rows.items()}
    bad = {rid: (got[rid], expected[rid], (intake_rows[rid].body or "")[:300]) for rid in expected if got[rid] != expected[rid]}
    assert not bad, list(bad.items())[:5]


def test_decode_failures_match_bruteforce(spark, tables, intake_rows):
    got = {
        r.request_id: (r.error, [tuple(f) for f in (r.decode_failures or [])])
        for r in ingest_applications(read_requests(spark, tables, "intake_requests"))
        .select("request_id", "error", "decode_failures")
        .collect()
    }
    bad = {}
    for rid, r in intake_rows.items():
        doc, ok = bf.parse(r.body)
        if not ok:
            want = ("No JSON found in request", [])
        else:
            failures, _ = bf.decode(doc)
            want = ("Could not parse JSON in request" if failures else None, failures)
        have = (got[rid][0], got[rid][1] if got[rid][0] else [])
        if have != want:
            bad[rid] = (have, want, (r.body or "")[:300])
    assert not bad, list(bad.items())[:5]


def test_contract_matches_bruteforce(spark, tables, intake_rows):
    got = {
        r.request_id: r.violations
        for r in validate_contract(read_requests(spark, tables, "intake_requests")).select("request_id", "violations").collect()
    }
    bad = {}
    for rid, r in intake_rows.items():
        doc, ok = bf.parse(r.body)
        if not ok:
            assert rid not in got
            continue
        want = ",".join(bf.contract_items(doc))
        if got.get(rid) != want:
            bad[rid] = (got.get(rid), want, r.body[:300])
    assert not bad, list(bad.items())[:5]
