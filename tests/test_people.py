"""Jobs about people against plain Python, on the tables and on small made-up rows."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from intakeflow.plans import calls, inputs, intake, people
from intakeflow.sources.tables import read_table

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def _key(nino: str | None) -> str | None:
    return None if nino is None else re.sub(r"\s", "", nino).upper()


def test_links_carry_on_through_chains_and_hot_values(spark):
    chain = [(f"n{i:03}", f"v{j}") for i in range(100) for j in (i, i + 1)]
    star = [(f"s{i:03}", "hot") for i in range(300)]
    rows = spark.createDataFrame([*chain, *chain, *star, ("alone", "own")], "nino string, value string")
    got = {r.nino: (r.group_nino, r.people) for r in people.linked_people(rows).collect()}
    assert got == {n: ("n000", 100) for n, _ in chain} | {n: ("s000", 300) for n, _ in star}


@FOLDERS
def test_linked_applicants(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    group: dict[str, str] = {}

    def root(x: str) -> str:
        while group.setdefault(x, x) != x:
            x = group[x]
        return x

    log = inputs.triaged(spark, tables, columns=["stage", "nino", "sort_code", "account_number", "email"])
    for r in log.where("stage not in ('no_json', 'decode')").collect():
        if not _key(r.nino):
            continue
        values = []
        if re.fullmatch(r"\d\d-\d\d-\d\d", r.sort_code or "", re.A) and re.fullmatch(r"\d{1,8}", r.account_number or "", re.A):
            values.append(("bank", r.sort_code, r.account_number))
        if r.email is not None and len(r.email) <= 254 and re.fullmatch(r".{1,64}@.{1,252}", r.email):
            values.append(("email", r.email))
        for value in values:
            a, b = root(_key(r.nino)), root(str(value))
            group[max(a, b)] = min(a, b)
    members: dict[str, list[str]] = {}
    for name in group:
        if not name.startswith("("):
            members.setdefault(root(name), []).append(name)
    want = {n: (min(g), len(g)) for g in members.values() if len(g) > 1 for n in g}
    assert {r.nino: (r.group_nino, r.people) for r in people.linked_applicants(spark, tables).collect()} == want


@FOLDERS
def test_eligibility_evidence(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    checks = [r for r in inputs.settled_operation(spark, tables, "claimant_check").collect() if r.outcome == "answered"]
    want = {}
    for r in inputs.settled_operation(spark, tables, "create_account").where("outcome = 'created'").collect():
        past = [c for c in checks if _key(c.nino) == r.nino and c.received_at <= r.received_at]
        best = max(past, key=lambda c: (c.received_at, c.request_id), default=None)
        want[r.request_id] = (r.nino, *((best.request_id, best.received_at, best.uc_claimant, best.within_threshold) if best else (None,) * 4))
    rows = people.eligibility_evidence(spark, tables).collect()
    assert len(rows) == len(want) and {r.request_id: tuple(r)[1:] for r in rows} == want


def test_the_latest_note_counts_up_to_the_same_moment(spark):
    events = spark.sql("select 'p' who, timestamp'2024-01-01' + make_interval(0, 0, 0, id) at, id from range(40)")
    notes = spark.sql("select 'p' who, timestamp'2024-01-03' + make_interval(0, 0, 0, 7 * (id div 2)) at, id from range(6)")
    notes = notes.select("who", "at", F.struct("at", "id").alias("note"))
    got = {r.id: r.note and r.note.id for r in people.latest_before(events, notes, "who", "at").collect()}
    assert got == {i: None if i < 2 else 1 if i < 9 else 3 if i < 16 else 5 for i in range(40)}


@FOLDERS
def test_nino_record_index(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    want = {(r.person, r.table_name, r.request_id) for r in calls.people_of_requests(spark, tables).collect() if r.person is not None}
    for name in ("intake_requests", "replies"):
        for r in read_table(spark, tables, name).collect():
            text = f"{r.body or ''}\n{getattr(r, 'exception', None) or ''}"
            want |= {(token.upper(), name, r.request_id) for token in re.findall("[A-Za-z]{2}[0-9]{6}[A-Za-z]", text)}
    rows = people.nino_record_index(spark, tables).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    assert {r.nino for r in calls.nino_activity(spark, tables).collect()} <= {r.nino for r in rows}


@FOLDERS
def test_resubmission_job(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    mine: dict[str, list] = {}
    for r in inputs.settled_operation(spark, tables, "create_account").collect():
        mine.setdefault(r.nino, []).append(r)
    want = {}
    for nino, asked in mine.items():
        unsettled = [c for c in asked if c.outcome == "failed" and c.reply_status not in (400, 201)]
        if unsettled and not any(c.reply_status in (201, 409) for c in asked):
            last = max(unsettled, key=lambda c: (c.received_at, c.request_id))
            want[nino] = (last.request_id, last.received_at, len(unsettled))
    rows = people.resubmission_job(spark, tables).collect()
    assert len(rows) == len(want) and {r.nino: (r.request_id, r.received_at, r.open_calls) for r in rows} == want
    assert all(json.loads(r.payload_json)["nino"] == r.nino for r in rows)


def test_account_extract_audit(spark, small_tables):
    numbers = {r.nino: r.account_number for r in read_table(spark, small_tables, "accounts").collect()}
    calls_made = inputs.settled_operation(spark, small_tables, "create_account").where("outcome in ('created', 'already_existed')").collect()
    rows = {r.request_id: r for r in people.account_extract_audit(spark, small_tables).collect()}
    assert len(rows) == len(calls_made)
    for c in calls_made:
        differs = c.account_number is not None and c.account_number != numbers.get(c.nino)
        want = "missing" if c.nino not in numbers else "number_differs" if differs else "agrees"
        assert (rows[c.request_id].finding, rows[c.request_id].extract_number) == (want, numbers.get(c.nino))


def test_latency_by_resource_and_quarantine_trend(spark, small_tables):
    replies = {r.request_id: r.elapsed_ns for r in read_table(spark, small_tables, "replies").collect()}
    asked: dict[str, dict] = {}
    for r in read_table(spark, small_tables, "account_queries").collect():
        asked.setdefault(r.resource, {})[r.request_id] = replies.get(r.request_id)
    for r in calls.account_query_latency_by_resource(spark, small_tables).collect():
        times = sorted(t for t in asked[r.resource].values() if t is not None)
        assert (r.queries, r.timed, r.max_ns) == (len(asked[r.resource]), len(times), times[-1] if times else None)
        place = 0.95 * (len(times) - 1)
        low = int(place)
        assert r.p95_ns == pytest.approx(times[low] + (times[min(low + 1, len(times) - 1)] - times[low]) * (place - low))
    trend = intake.quarantine_trend(spark, small_tables).collect()
    assert all(r.week.weekday() == 0 for r in trend)
    items = {r.path + ":" + r.kind: r.requests for r in intake.decode_error_paths(spark, small_tables).collect()}
    stages = {(r.operation, r.stage): r.requests for r in intake.triage_stage_counts(spark, small_tables).collect()}
    totals: dict[str, int] = {}
    for r in trend:
        totals[r.item] = totals.get(r.item, 0) + r.requests
    assert all(totals[item] == n for item, n in items.items())
    for stage in ("no_json", "dob_future", "dob_before_1800"):
        assert totals.get(stage, 0) == sum(n for (_, s), n in stages.items() if s == stage)
