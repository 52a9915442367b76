"""Reply decision tables, lookups and metrics on rows built here, and percentiles against Spark's own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from intakeflow.operators.lookup import check_claimants, lookup_accounts
from intakeflow.operators.metrics import approx_percentiles, exact_percentiles
from intakeflow.operators.reconcile import call_requests, settle_calls
from intakeflow.operators.replies import decode_responses

CALLS = "request_id bigint, operation string, received_at timestamp, resource string"
REPLIES = "request_id bigint, status int, body string, exception string, elapsed_ns bigint"

# Made-up provider and agency replies, for the test only.
CASES = [
    ("create_account", (201, '{"accountNumber":"1234567890"}', None), ("created", 201, None, None, None, False, None)),
    ("create_account", (201, "{}", None), ("failed", 500, None, "account created but no account number was returned", "", False, None)),
    ("create_account", (409, "", None), ("already_existed", 409, None, None, None, False, None)),
    ("create_account", (400, '{"error":{"errorMessageId":"E1","errorMessage":"m","errorDetail":"AB123456C"}}', None),
     ("failed", 500, "E1", "m", "AB123456C", True, "Received unexpected http status in response to create account")),
    ("create_account", (400, '"text"', None), ("failed", 500, "", "Bad request", "", True, "Received unexpected http status in response to create account")),
    ("create_account", (200, "{}", None), ("failed", 500, "", "Server error", "", True, "Received unexpected http status in response to create account")),
    ("create_account", (None, None, "timeout"), ("failed", 500, None, "Encountered error while trying to create account", "timeout", True, "Failed to make call to create account")),
    ("create_account", None, ("failed", 500, None, "Encountered error while trying to create account", "no reply", True, "Failed to make call to create account")),
    ("update_email", (200, "", None), ("updated", 200, None, None, None, False, None)),
    ("update_email", (503, "AB123456C", None), ("failed", 500, "", None, "Could not update email", True, "Received unexpected http status in response to update email")),
    ("update_email", None, ("failed", 500, "", None, "Could not update email", True, "Failed to make call to update email")),
    ("query_account", (200, '{"a":1}', None), ("passed", 200, None, None, None, False, None)),
    ("query_account", (400, "bad", None), ("passed", 400, None, None, None, False, None)),
    ("query_account", (500, "AB123456C", None), ("failed", 500, None, None, None, False, None)),
    ("query_account", None, ("failed", 500, None, None, None, True, "Failed to make call to query account")),
    ("claimant_check", (200, '{"ucClaimant":"Y","withinThreshold":"N"}', None), ("answered", 200, None, None, None, False, None)),
    ("claimant_check", (200, "not json", None), ("failed", 500, None, None, None, True, "Failed to make call to uc claimant check")),
    ("claimant_check", (500, "", None), ("failed", 500, None, None, None, True, "Received unexpected http status in response to uc claimant check")),
    ("claimant_check", (None, None, "refused"), ("failed", 500, None, None, None, True, "Failed to make call to uc claimant check")),
]


@pytest.fixture(scope="module")
def settled(spark):
    calls = spark.createDataFrame(
        [(i, op, None, "account") for i, (op, _, _) in enumerate(CASES)], CALLS
    )
    replies = spark.createDataFrame(
        [(i, *reply, 1000 * i) for i, (_, reply, _) in enumerate(CASES) if reply is not None], REPLIES
    )
    return {r.request_id: r for r in settle_calls(call_requests(calls), replies).collect()}


def test_every_decision_row(settled):
    for i, (op, reply, want) in enumerate(CASES):
        row = settled[i]
        outcome, status, mid, msg, detail, counted, alert = want
        assert (row.outcome, row.out_status, row.counted_error, row.alert) == (outcome, status, counted, alert), (i, op, row)
        if op == "create_account":
            assert (row.error_message_id, row.error_message, row.error_detail) == (mid, msg, detail), (i, row)
        if op == "update_email" and outcome == "failed":
            assert (row.error_message_id, row.error_detail) == (mid, detail)


def test_failure_texts(settled):
    assert settled[0].account_number == "1234567890"
    assert "503" in settled[9].error_message and "<NINO>" in settled[9].error_message and "AB123456C" not in settled[9].error_message
    assert "no reply" in settled[10].error_message
    assert settled[11].out_body == '{"a":1}' and settled[12].out_body == "bad"
    assert settled[13].out_body.startswith("Could not retrieve account due to : ") and "500" in settled[13].out_body
    assert "<NINO>" in settled[13].out_body
    assert settled[14].out_body == "Could not retrieve account due to : no reply"
    assert (settled[15].uc_claimant, settled[15].within_threshold, settled[15].out_body) == ("Y", "N", '{"ucClaimant":"Y","withinThreshold":"N"}')
    assert settled[16].out_body == "" and settled[16].uc_claimant is None


def test_decode_responses(spark):
    bodies = ['{"accountNumber":"0012"}', None, "", "nope", "null", '{"accountNumber":12}', "[1]", '"x"', "{}"]
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id bigint, body string")
    rows = decode_responses(df).orderBy("request_id").collect()
    unreadable, empty, shape = "Could not read http response as JSON", "No JSON found in body of http response", "Could not parse http response JSON"
    assert [(r.account_number, r.decode_error) for r in rows] == [
        ("0012", None), (None, unreadable), (None, unreadable), (None, unreadable), (None, empty),
        (None, shape), (None, shape), (None, shape), (None, shape),
    ]


def test_lookups(spark):
    queries = spark.createDataFrame(
        [(1, "account", [("nino", [" ab 123456 c"]), ("x", [])]), (2, "account", [("other", ["1"])]), (3, "account", [("nino", [])]),
         (4, "account", [("nino", ["ZZ999999Z", "AB123456C"])])],
        "request_id bigint, resource string, params array<struct<name:string, values:array<string>>>",
    )
    accounts = spark.createDataFrame([("AB123456C", "001", 5.0, None)], "nino string, account_number string, balance double, closed_on date")
    rows = {r.request_id: r for r in lookup_accounts(queries, accounts).collect()}
    assert (rows[1].nino, rows[1].found, rows[1].account_number) == ("AB123456C", True, "001")
    assert (rows[2].nino, rows[2].found) == (None, False)
    assert (rows[3].nino, rows[3].found) == (None, False)
    assert (rows[4].nino, rows[4].found) == ("ZZ999999Z", False)
    checks = spark.createDataFrame(
        [(1, "ab123456c", 650.0), (2, "CD123456C", 650.0), (3, "EF123456C", 650.0), (4, "GH123456C", 10.0)],
        "request_id bigint, nino string, threshold double",
    )
    claimants = spark.createDataFrame([("AB123456C", 650.0), ("EF123456C", None), ("GH123456C", 10.5)], "nino string, earnings double")
    flags = {r.request_id: (r.uc_claimant, r.within_threshold) for r in check_claimants(checks, claimants).collect()}
    assert flags == {1: ("Y", "Y"), 2: ("N", None), 3: ("Y", None), 4: ("Y", "N")}


def test_exact_percentiles_match_spark(spark):
    values = [(g, v) for g in ("a", "b") for v in ([5, 1, 9, 9, 9, 0, 3, 10**12, 7, 2] if g == "a" else [42])]
    values += [("c", None), ("d", 7), ("d", 7), ("d", 7)] + [("e", v * 37 % 1001) for v in range(3000)]
    df = spark.createDataFrame(values, "g string, v bigint")
    fractions = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    got = {r.g: (r.p50, r.p95, r.p99) for r in exact_percentiles(df, ["g"], "v", fractions).collect()}
    want = {
        r.g: tuple(r.p)
        for r in df.groupBy("g").agg(F.percentile("v", [0.5, 0.95, 0.99]).alias("p")).where(F.col("p").isNotNull()).collect()
        if r.p is not None
    }
    assert set(got) == {"a", "b", "d", "e"}
    for g, triple in want.items():
        assert got[g] == pytest.approx(triple, rel=1e-12), g


def test_approx_percentiles_rank_error(spark):
    values = [("x", v) for v in range(1, 10001)]
    df = spark.createDataFrame(values, "operation string, elapsed_ns bigint")
    row = approx_percentiles(df).collect()[0]
    n = 10000
    for f, got in ((0.5, row.p50_ns), (0.95, row.p95_ns), (0.99, row.p99_ns)):
        assert (f - 0.01) * n <= got <= (f + 0.01) * n + 1


def test_exact_percentiles_with_null_group_keys(spark):
    df = spark.createDataFrame([(None, 1), (None, 3), ("x", 10)], "g string, v bigint")
    got = {r.g: r.p50 for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5}).collect()}
    assert got == {None: 2.0, "x": 10.0}
