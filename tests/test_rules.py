"""Exact values of the cleaning, masking, duration and decoding rules on rows built here."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from intakeflow.functions.durations import duration_label
from intakeflow.functions.regex import ecma_to_java
from intakeflow.functions.text import clean, mask_ninos, count_ninos, squeeze
from intakeflow.operators.cleanse import clean_country_code, clean_sort_code, normalize_bank_details
from intakeflow.operators.ingest import ingest_applications
from intakeflow.operators.triage import triage_applications
from intakeflow.operators.validate import check_birth_dates, validate_contract


def _one(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_clean_and_squeeze(spark):
    values = ["\tMarguerite \n", "Odile\r\n\r\nRuth", " 4b\t Quay\n-side ", None, "u\x0b\x0cv", "\n", "x" + " " * 5000 + "y"]
    assert _one(spark, values, clean) == ["Marguerite", "Odile Ruth", "4b Quay -side", None, "u v", "", "x y"]
    assert _one(spark, ["ZE2 9\tQQ", "\n7 7 "], squeeze) == ["ZE29QQ", "77"]


def test_no_break_and_zero_width_spaces_are_kept(spark):
    assert _one(spark, [" a​"], clean) == [" a​"]


def test_country_codes(spark):
    values = ["other", "OTHER", "Other", "GB-ENG", "GB-NIR", "GB-SCT", "GB-WLS", " gb ", "FR", None]
    assert _one(spark, values, clean_country_code) == [None, None, None, "GB", "GB", "GB", "GB", "gb", "FR", None]


def test_sort_codes(spark):
    values = ["9081-72", "908172", "90 81 72", "90_81_72", "\n90\r81\t72", "90817", "90-81-72"]
    assert _one(spark, values, clean_sort_code) == ["90-81-72"] * 5 + ["90-81-7", "90-81-72"]


def test_bank_details_idempotent(spark):
    df = spark.createDataFrame(
        [("40 11\t27", "\n5550 1\r234", "r/ 7\tq", "Ms\n\nO  Quill ")],
        "sort_code string, account_number string, roll_number string, account_name string",
    )
    once = normalize_bank_details(df)
    assert once.collect()[0] == ("40-11-27", "55501234", "r/7q", "Ms O Quill")
    assert normalize_bank_details(once).collect() == once.collect()


def test_nino_masking(spark):
    # Made-up identifiers, for the test only.
    values = ["id=HK102938B;", "HK10293B", "HK102938", "zHK102938Bz", "HK 10 29 38 B", None, "hk102938bLM564738A"]
    assert _one(spark, values, mask_ninos) == ["id=<NINO>;", "HK10293B", "HK102938", "z<NINO>z", "HK 10 29 38 B", None, "<NINO><NINO>"]
    assert _one(spark, values, count_ninos) == [1, 0, 0, 1, 0, 0, 2]
    masked = _one(spark, values, mask_ninos)
    assert _one(spark, masked, mask_ninos) == masked


@pytest.mark.parametrize(
    "nanos,label",
    [(0, "0ns"), (2, "2ns"), (1234567890, "1s 234ms"), (1000000005, "1s 5ns"), (60000000000, "1m"),
     (7 * 86400 * 10**9, ""), (8 * 86400 * 10**9, "1d"), (999, "999ns"), (1000, "1μs"), (3723 * 10**9, "1h 2m"),
     (86400 * 10**9 + 1, "1d 1ns")],
)
def test_duration_labels(spark, nanos, label):
    assert _one(spark, [nanos], duration_label, "bigint") == [label]


def test_ecma_patterns():
    assert ecma_to_java("^online$|^callCentre$") == "^online\\z|^callCentre\\z"
    assert ecma_to_java("^.{1,64}@[.]$") == "^[^\\n\\r\\u2028\\u2029]{1,64}@[.]\\z"


# A made-up applicant, for the test only.
VALID = {
    "forename": "Odile", "surname": "Quill", "dateOfBirth": "19910317", "nino": "HK102938B",
    "contactDetails": {"address1": "9 Tern Quay", "address2": "Lowmarsh", "address3": "Eastfen", "postcode": "ZE29QQ",
                       "countryCode": "NO", "email": "odile@quill.example", "phoneNumber": "01632960111", "communicationPreference": "00"},
    "registrationChannel": "callCentre",
    "nbaDetails": {"sortCode": "90-81-72", "accountNumber": "55501234", "rollNumber": "r/7q-2", "accountName": "O Quill"},
    "version": "V2.0", "systemId": "bulk-7",
}


def _with(path, value):
    doc = json.loads(json.dumps(VALID))
    *parents, leaf = path.split(".")
    target = doc
    for p in parents:
        target = target[p]
    if value is KeyError:
        del target[leaf]
    else:
        target[leaf] = value
    return json.dumps(doc)


def _requests(spark, bodies):
    rows = [(i, "2025-01-01 12:00:00", "create_account", b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id bigint, received_at string, operation string, body string")
    return df.withColumn("received_at", F.to_timestamp("received_at"))


def test_decoding_labels(spark):
    # Made-up application bodies, for the test only.
    bodies = [json.dumps(VALID), None, "", "  ", '{"a":', json.dumps(VALID) + " junk", '"just a string"', "[1]",
              _with("dateOfBirth", "not a date"), _with("dateOfBirth", 0), _with("forename", KeyError), _with("forename", None),
              _with("contactDetails.postcode", 5), _with("dateOfBirth", "19850230"), _with("nbaDetails", None), _with("extra", 1)]
    rows = ingest_applications(_requests(spark, bodies)).orderBy("request_id").collect()
    errors = [r.error for r in rows]
    no_json, bad = "No JSON found in request", "Could not parse JSON in request"
    assert errors == [None, no_json, no_json, no_json, no_json, no_json, bad, bad, bad, bad, bad, bad, bad, None, None, None]
    assert [tuple(f) for f in rows[12].decode_failures] == [("contactDetails.postcode", "type")]
    assert [tuple(f) for f in rows[10].decode_failures] == [("forename", "missing")]
    assert str(rows[13].date_of_birth) == "1985-02-28"
    assert rows[14].sort_code is None


# Per rule of the contract: a field, a value just inside the rule, one just outside it, and the keyword it breaks.
LIMITS = [
    ("version", "V20.14", "V20.145", "maxLength"),
    ("systemId", "s" * 20, "s" * 21, "maxLength"),
    ("systemId", "s", "", "minLength"),
    ("nino", "HK102938D", "HK102938E", "pattern"),
    ("forename", "b" * 26, "b" * 27, "maxLength"),
    ("surname", "c" * 300, "c" * 301, "maxLength"),
    ("surname", "Quill", KeyError, "required"),
    ("dateOfBirth", "19931201", "19931301", "pattern"),
    ("contactDetails.address1", "f", 7, "type"),
    ("contactDetails.address2", "d" * 35, "d" * 36, "maxLength"),
    ("contactDetails.postcode", "e" * 10, "e" * 11, "maxLength"),
    ("contactDetails.countryCode", "SE", "se", "pattern"),
    ("contactDetails.communicationPreference", "02", "03", "pattern"),
    ("contactDetails.phoneNumber", "4" * 15, "4" * 16, "maxLength"),
    ("contactDetails.email", "q@" + "r" * 252, "qq@" + "r" * 252, "maxLength"),
    ("registrationChannel", "online", "Online", "pattern"),
    ("nbaDetails.accountNumber", "7", "7x", "pattern"),
    ("nbaDetails.sortCode", "11-22-33", "11-2233-", "pattern"),
    ("nbaDetails.accountName", "Qu", "Q", "minLength"),
    ("nbaDetails.rollNumber", "r/.-", "r/._", "pattern"),
]


def test_contract_limits_from_both_sides(spark):
    inside = [_with(path, good) for path, good, _, _ in LIMITS]
    outside = [_with(path, bad) for path, _, bad, _ in LIMITS] + [_with("nickname", "Oddie")]
    rows = validate_contract(_requests(spark, inside + outside)).orderBy("request_id").collect()
    found = [r.violations for r in rows]
    assert found[: len(LIMITS)] == [""] * len(LIMITS)
    assert found[len(LIMITS) :] == [f"{path}:{keyword}" for path, _, _, keyword in LIMITS] + ["nickname:additionalProperties"]
    assert [r.valid for r in rows] == [not v for v in found]


def test_birth_date_checks(spark):
    bodies = [_with("dateOfBirth", v) for v in ["18000101", "17991231", "20250101", "20250102", "19850230", None, 5]]
    bodies.append(_with("dateOfBirth", KeyError))
    rows = check_birth_dates(_requests(spark, bodies)).orderBy("request_id").collect()
    assert [r.dob_check for r in rows] == [None, "before_1800", None, "future", "unparseable", "not_string", "not_string", "missing"]
