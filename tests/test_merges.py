"""Keyed merges: insert, keep, replace, reruns and restarts after a stopped load."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from intakeflow.operators.buckets import BucketedTable
from intakeflow.operators.merge import commit, committed_versions, read_current, upsert
from intakeflow.plans import calls, inputs, merges

SCHEMA = "id bigint, value string, has_reply boolean"


def test_upsert_keeps_inserts_and_replaces(spark):
    current = spark.createDataFrame([(1, "a", False), (2, "b", True)], SCHEMA)
    incoming = spark.createDataFrame([(1, "a2", True), (2, "b2", True), (3, "c", False), (3, "c", False)], SCHEMA)
    kept = {r.id: r.value for r in upsert(current, incoming, ["id"]).collect()}
    assert kept == {1: "a", 2: "b", 3: "c"}
    replaced = {r.id: r.value for r in upsert(current, incoming, ["id"], F.col("has_reply")).collect()}
    assert replaced == {1: "a2", 2: "b", 3: "c"}


def test_stopped_load_is_ignored_and_rerun_is_a_no_op(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    rows = spark.createDataFrame([(1, "a", True)], SCHEMA)
    commit(upsert(read_current(spark, table, SCHEMA), rows, ["id"]), table)
    # A load that stopped before its write committed leaves a version folder without _SUCCESS.
    os.makedirs(f"{table}/v=1")
    assert committed_versions(spark, table) == [0]
    again = commit(upsert(read_current(spark, table, SCHEMA), rows, ["id"]), table)
    assert sorted(again.collect()) == sorted(rows.collect())
    assert committed_versions(spark, table) == [0, 2]


def test_a_load_writes_only_the_buckets_that_it_touches(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    first = spark.range(500).selectExpr("id", "concat('v', id) value", "id % 2 = 0 has_reply")
    table = BucketedTable(spark, folder, SCHEMA, ["id"], buckets=16).merge(first, ["id"])
    before = dict(table.loads)
    assert sorted(before) == list(range(16)) and sorted(table.read().collect()) == sorted(first.collect())
    # A load that stopped before its list of buckets was written leaves rows that count for nothing.
    os.makedirs(f"{folder}/rows/v=1/_bucket=3")
    late = spark.createDataFrame([(7, "late", True), (None, "no id", True)], SCHEMA)
    table = BucketedTable(spark, folder, SCHEMA, ["id"]).merge(late, ["id"], F.col("has_reply"))
    changed = table.touched(late)
    assert {b for b in table.loads if table.loads[b] != before[b]} == changed and len(changed) <= 2
    assert set(os.listdir(f"{folder}/rows/v=2")) >= {f"_bucket={b}" for b in changed}
    assert {r.id: r.value for r in table.read().collect()} == {i: "late" if i == 7 else f"v{i}" for i in range(500)} | {None: "no id"}
    # A bucket whose last row goes is no longer listed, and an empty load changes nothing.
    emptied = table.replace(first.limit(0), changed)
    assert emptied.loads.keys() == table.loads.keys() - changed
    assert emptied.merge(first.limit(0), ["id"]).loads == emptied.loads


def test_call_log_upsert_equals_call_log(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    upserted = sorted(tuple(r) for r in merges.call_log_upsert(spark, tables).collect())
    direct = sorted(tuple(r) for r in calls.call_log_job(spark, tables).collect())
    assert upserted == direct


def test_calls_and_replies_of_different_loads_are_paired(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/calls"
    log = inputs.triaged(spark, tables, columns=inputs.CALL_INPUT)
    loaded = inputs.call_table(log, inputs.queries_log(spark, tables), inputs.checks_log(spark, tables))
    replies = inputs.replies(spark, tables)
    early = F.col("request_id") % 2 == 0
    # Half of the calls come a load before their replies, the others a load after them.
    merges.merge_calls(spark, table, loaded.where(early), replies.where(~early))
    merges.merge_calls(spark, table, loaded.where(~early), replies.where(early))
    merged = sorted(tuple(r) for r in merges.merge_calls(spark, table, loaded, replies).collect())
    assert merged == sorted(tuple(r) for r in calls.call_log_job(spark, tables).collect())


def test_a_creation_merged_before_its_reply_is_replaced(spark):
    ledger = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ledger"
    row = "1L request_id, 'n' nino, timestamp'2024-01-01' received_at"
    merges.merge_creations(spark, ledger, spark.sql(f"select {row}, 'failed' outcome, null account_number, null elapsed_ns"))
    merged = merges.merge_creations(spark, ledger, spark.sql(f"select {row}, 'created' outcome, '7' account_number, 5L elapsed_ns"))
    assert [(r.nino, r.account_number, r.created, r.existed) for r in merges.register_from_ledger(merged).collect()] == [("n", "7", 1, 0)]


@pytest.mark.parametrize("job", [merges.accepted_applications_merge, merges.account_register_merge, merges.apply_email_updates])
def test_a_second_load_into_the_same_table_changes_nothing(spark, data_dir, job):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    first = sorted(map(str, job(spark, f"{data_dir}/sf0.001", table).collect()))
    assert first and first == sorted(map(str, job(spark, f"{data_dir}/sf0.001", table).collect()))


def test_email_updates_split_over_loads_equal_one_load(spark, data_dir):
    source, target = f"{data_dir}/sf0.01", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    whole = sorted(map(str, merges.apply_email_updates(spark, source).collect()))
    assert sum("updated=True" in r for r in whole) > 20
    # Later requests come first, and half of the replies come a load before or after their requests.
    loads = [("received_at >= '2024-06-01'", "request_id % 2 = 0"), ("received_at < '2024-06-01'", "request_id % 2 = 1"), ("true", "false")]
    for i, (asked, answered) in enumerate(loads):
        tables = f"{target}/load{i}"
        for name in ("intake_requests", "account_queries", "claimant_checks", "replies", "accounts"):
            rows = spark.read.parquet(f"{source}/{name}.parquet")
            rows = rows if name == "accounts" else rows.where(answered if name == "replies" else asked)
            rows.write.parquet(f"{tables}/{name}.parquet")
        merged = merges.apply_email_updates(spark, tables, f"{target}/table")
    assert sorted(map(str, merged.collect())) == whole
