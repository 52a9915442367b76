"""Triage leaves its rules to compiled code and reads each body in few passes; the texts are made up for the test."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from intakeflow.functions.text import clean
from intakeflow.operators.triage import triage_applications
from intakeflow.schemas import TABLES
from intakeflow.session import configure


@pytest.fixture(scope="module")
def plan(spark) -> str:
    stages = triage_applications(spark.createDataFrame([], TABLES["intake_requests"])).select("request_id", "stage")
    return stages._jdf.queryExecution().optimizedPlan().toString()


def test_no_rule_is_interpreted_row_by_row(plan):
    assert "lambda" not in plan


def test_texts_are_not_looked_up_one_by_one(plan):
    assert not re.search(r"try_variant_get\(_doc#\d+, \$\.\w+, StringType", plan)


def test_cleaning_passes_over_texts_that_it_cannot_change(spark):
    def cleaned(text: str) -> str:
        spaced = text.translate({9: " ", 10: " ", 13: " "}).strip("".join(map(chr, range(0x21))))
        return re.sub(r"[ \t\n\x0B\f\r]{2,}", " ", spaced)

    around = ["", " ", "  ", "\t", "\n", "\r\n", "\x0b", "\x0b\f", "\x00", "\x1f ", " ", "\u0085", " "]
    texts = [*around, *(f"{a}x{b}é{c}" for a in around for b in around for c in around)]
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string").select("text", clean(F.col("text")).alias("cleaned"))
    assert "RLIKE" in rows._jdf.queryExecution().optimizedPlan().toString()
    assert [r.cleaned for r in rows.collect()] == [*map(cleaned, texts), None]


def test_long_rules_are_split_into_methods_that_the_jvm_compiles(spark):
    assert int(configure(spark).conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
