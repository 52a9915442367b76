"""Reports against direct formulations on the whole sf0.01 tables."""

from __future__ import annotations

import calendar
import datetime as dt
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from intakeflow.plans import calls, inputs, intake
from intakeflow.sources.tables import read_requests
from tests import bruteforce as bf


def _utc_day(ts: dt.datetime) -> dt.date:
    if ts.tzinfo is None:
        ts = ts.astimezone()
    return ts.astimezone(dt.timezone.utc).date()


def _dob_check(body, day):
    doc, ok = bf.parse(body)
    if not ok or not isinstance(doc, dict):
        return "skip"
    if "dateOfBirth" not in doc:
        return "missing"
    v = doc["dateOfBirth"]
    if not isinstance(v, str):
        return "not_string"
    if not re.fullmatch(r"[0-9]{8}", v):
        return "unparseable"
    y, m, d = int(v[:4]), int(v[4:6]), int(v[6:])
    if y < 1 or not 1 <= m <= 12 or not 1 <= d <= calendar.monthrange(y, m)[1]:
        return "unparseable"
    born = dt.date(y, m, d)
    if born > day:
        return "future"
    if y < 1800:
        return "before_1800"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_birth_dates(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    rows = read_requests(spark, tables, "intake_requests").collect()
    want = {r.request_id: _dob_check(r.body, _utc_day(r.received_at)) for r in rows}
    want = {k: v for k, v in want.items() if v != "skip"}
    got = {r.request_id: r.dob_check for r in intake.check_birth_dates(spark, tables).collect()}
    assert got == want


def test_call_metrics_against_direct_aggregates(spark, small_tables):
    settled = inputs.settled_calls(spark, small_tables)
    direct = settled.groupBy("operation").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if("counted_error").alias("counted_errors"),
        F.count("elapsed_ns").alias("timed"),
        F.min("elapsed_ns").alias("min_ns"),
        F.avg("elapsed_ns").alias("mean_ns"),
        F.max("elapsed_ns").alias("max_ns"),
        F.percentile("elapsed_ns", [0.5, 0.95, 0.99]).alias("p"),
    )
    want = {r.operation: r for r in direct.collect()}
    got = {r.operation: r for r in calls.call_metrics(spark, small_tables).collect()}
    assert set(got) == set(want)
    for op, w in want.items():
        g = got[op]
        assert (g.calls, g.counted_errors, g.timed, g.min_ns, g.max_ns) == (w.calls, w.counted_errors, w.timed, w.min_ns, w.max_ns)
        assert g.mean_ns == pytest.approx(w.mean_ns)
        assert (g.p50_ns, g.p95_ns, g.p99_ns) == pytest.approx(tuple(w.p), rel=1e-12)


def test_daily_report_percentiles(spark, small_tables):
    settled = inputs.settled_calls(spark, small_tables).withColumn("day", F.to_date("received_at"))
    direct = settled.groupBy("day", "operation").agg(F.percentile("elapsed_ns", [0.5, 0.95]).alias("p"), F.count(F.lit(1)).alias("calls"))
    want = {(r.day, r.operation): (r.calls, tuple(r.p) if r.p else (None, None)) for r in direct.collect()}
    got = {(r.day, r.operation): (r.calls, (r.p50_ns, r.p95_ns)) for r in calls.daily_call_report(spark, small_tables).collect()}
    assert set(got) == set(want)
    for key, (n, p) in want.items():
        assert got[key][0] == n
        if p[0] is None:
            assert got[key][1] == (None, None)
        else:
            assert got[key][1] == pytest.approx(p, rel=1e-12)


def test_slowest_calls_against_one_window(spark, small_tables):
    timed = inputs.settled_calls(spark, small_tables).where(F.col("elapsed_ns").isNotNull())
    w = Window.partitionBy("operation").orderBy(F.col("elapsed_ns").desc(), F.col("request_id").asc())
    direct = timed.withColumn("rank", F.row_number().over(w)).where("rank <= 10")
    want = sorted((r.operation, r.rank, r.request_id, r.elapsed_ns) for r in direct.collect())
    got = sorted((r.operation, r.rank, r.request_id, r.elapsed_ns) for r in calls.slowest_calls(spark, small_tables).collect())
    assert got == want


def _key(nino):
    return None if nino is None else re.sub(r"[ \t\n\x0b\f\r]", "", nino).upper()


@pytest.fixture(scope="module")
def python_intake(spark, small_tables):
    """Per distinct intake request: operation, received_at, stage, cleaned NINO and raw email, in plain Python."""
    out = {}
    for r in read_requests(spark, small_tables, "intake_requests").collect():
        stage, nino = bf.triage(r.body, _utc_day(r.received_at))
        email = None
        if stage not in ("no_json", "decode"):
            doc, _ = bf.parse(r.body)
            _, fields = bf.decode(doc)
            nino = bf.normalise(fields)["nino"]
            email = fields.get("contactDetails.email")
        out[r.request_id] = (r.operation, r.received_at, stage, nino, email)
    return out


def test_apply_email_updates(spark, small_tables, python_intake):
    from intakeflow.plans import merges

    replies = {r.request_id: r.status for r in read_requests(spark, small_tables, "replies").collect()}
    latest = {}
    for rid, (op, received, stage, nino, email) in python_intake.items():
        if op == "update_email" and stage == "accepted" and replies.get(rid) == 200 and email is not None:
            if nino not in latest or (received, rid) > latest[nino][0]:
                latest[nino] = ((received, rid), email, rid)
    accounts = inputs.extract(spark, small_tables, "accounts").collect()
    want = {}
    for a in accounts:
        if a.nino in latest:
            want[a.nino] = (latest[a.nino][1], True, latest[a.nino][2])
        else:
            want[a.nino] = (a.email, False, None)
    got = {r.nino: (r.email, r.updated, r.source_request_id) for r in merges.apply_email_updates(spark, small_tables).collect()}
    assert got == want


def test_application_funnel(spark, small_tables, python_intake):
    replies = {r.request_id: (r.status, r.body, r.exception) for r in read_requests(spark, small_tables, "replies").collect()}
    checked = {_key(r.nino) for r in read_requests(spark, small_tables, "claimant_checks").collect()}
    applied, accepted, account = set(), set(), set()
    for rid, (op, _, stage, nino, _) in python_intake.items():
        if op != "create_account" or stage in ("no_json", "decode"):
            continue
        applied.add(_key(nino))
        if stage == "accepted":
            accepted.add(_key(nino))
            status, _, _ = bf.settle("create_account", replies.get(rid))
            if status in (201, 409):
                account.add(_key(nino))
    steps = [("checked", checked), ("applied", applied), ("accepted", accepted), ("account", account)]
    want = {}
    prior = None
    for name, people in steps:
        prior = people if prior is None else prior & people
        want[name] = (len(people), len(prior))
    got = {r.step: (r.people, r.people_all_prior) for r in calls.application_funnel(spark, small_tables).collect()}
    assert got == want
