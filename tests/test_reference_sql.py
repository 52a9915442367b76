"""Reports equal their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from intakeflow.plans import calls
from intakeflow.plans.reference_sql import reference_sql

TABLES = ["intake_requests", "account_queries", "claimant_checks", "replies", "accounts", "claimants"]


def _norm(value):
    if isinstance(value, float):
        return round(value, 6) if not math.isnan(value) else "nan"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_dir, name, folder):
    tables = f"{data_dir}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    expected = con.execute(reference_sql()[name]).fetchall()
    df = getattr(calls, name)(spark, tables)
    got = [tuple(r) for r in df.collect()]
    assert _rows(got) == _rows(expected)
