"""Laws the jobs keep on the whole tables: round trips, idempotence and counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from intakeflow.operators.cleanse import normalize_applications, redact_identifiers
from intakeflow.operators.ingest import ingest_applications
from intakeflow.operators.triage import triage_applications
from intakeflow.sources.tables import read_requests, read_table


def test_triage_keeps_one_row_per_request(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        raw = read_table(spark, f"{data_dir}/{folder}", "intake_requests")
        log = triage_applications(read_requests(spark, f"{data_dir}/{folder}", "intake_requests"))
        assert log.count() == raw.select("request_id").distinct().count()


def test_masking_is_idempotent_and_complete(spark, small_tables):
    replies = read_requests(spark, small_tables, "replies")
    once = redact_identifiers(replies, ["body", "exception"])
    twice = redact_identifiers(once.drop("nino_tokens"), ["body", "exception"])
    assert twice.where(F.col("nino_tokens") > 0).count() == 0
    first = sorted(once.select("request_id", "body", "exception").collect())
    second = sorted(twice.select("request_id", "body", "exception").collect())
    assert first == second
