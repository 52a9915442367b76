"""Merge jobs: keep accepted applications, the account register, account emails and the call log current.

Each job loads its input once into a lasting table and returns the table's
contents.  The tables lie in hash buckets, and a load reads and rewrites only
those that its rows fall into (see :mod:`intakeflow.operators.buckets`).  Name
the table's folder as ``table_dir`` to go on with an existing table; without it
a new one is made in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.operators.buckets import BucketedTable
from intakeflow.operators.export import export_submissions
from intakeflow.operators.merge import commit, read_current, upsert
from intakeflow.operators.pairing import arrivals, pair
from intakeflow.operators.reconcile import CALL_LOG_COLUMNS, CALL_LOG_SCHEMA, call_requests, settle_calls
from intakeflow.operators.triage import materialize
from intakeflow.plans import inputs
from intakeflow.schemas import APPLICATION_COLUMNS, TABLES
from intakeflow.session import run_dir
from intakeflow.sources.tables import distinct_by_request, read_table

ACCEPTED_SCHEMA = "request_id BIGINT, operation STRING, received_at TIMESTAMP, nino STRING, payload_json STRING"


def merge_accepted(spark: SparkSession, table_dir: str, triaged_batch: DataFrame) -> DataFrame:
    """Insert a batch's accepted applications into the table keyed by request_id."""
    accepted = export_submissions(triaged_batch.where(F.col("stage") == "accepted"))
    rows = accepted.select("request_id", "operation", "received_at", "nino", "payload_json")
    return BucketedTable(spark, table_dir, ACCEPTED_SCHEMA, ["request_id"]).merge(rows, ["request_id"]).read()


def accepted_applications_merge(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert accepted applications by request id; a second load of the same rows changes nothing."""
    log = inputs.triaged(spark, tables_dir, columns=["request_id", "operation", "received_at", "stage", *APPLICATION_COLUMNS])
    return merge_accepted(spark, table_dir or run_dir(spark, "accepted_applications"), log)


LEDGER_SCHEMA = "request_id BIGINT, nino STRING, received_at TIMESTAMP, outcome STRING, account_number STRING, elapsed_ns BIGINT"
REGISTER_SCHEMA = "nino STRING, account_number STRING, created BIGINT, existed BIGINT"


def register_from_ledger(ledger: DataFrame) -> DataFrame:
    """Per NINO: the account number of the latest created call, and counts of created and existing."""
    settled = ledger.where(F.col("outcome").isin("created", "already_existed"))
    latest = F.max_by(
        F.col("account_number"),
        F.when(F.col("outcome") == "created", F.struct("received_at", "request_id")),
    )
    return settled.groupBy("nino").agg(
        latest.alias("account_number"),
        F.count_if(F.col("outcome") == "created").alias("created"),
        F.count_if(F.col("outcome") == "already_existed").alias("existed"),
    )


def merge_creations(spark: SparkSession, ledger_dir: str, settled: DataFrame) -> DataFrame:
    """Merge settled creations into the ledger; a call with a reply replaces the same call without one."""
    return BucketedTable(spark, ledger_dir, LEDGER_SCHEMA, ["nino"]).merge(settled, ["request_id"], F.col("elapsed_ns").isNotNull()).read()


def account_register_merge(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge settled account creations into a register keyed by NINO; merging again changes nothing.

    Calls are first merged into a ledger keyed by request_id, so a call is
    counted once however often it is merged, and one merged before its reply
    was there is replaced once it is; the register is the ledger summarised by
    NINO.  Both lie in buckets by NINO, and only those of the people in the
    load are summarised again.  A load that stopped between the two is to be
    run again.
    """
    table = table_dir or run_dir(spark, "account_register")
    calls = inputs.settled_operation(spark, tables_dir, "create_account")
    rows = materialize(calls.select("request_id", "nino", "received_at", "outcome", "account_number", "elapsed_ns"))
    merge_creations(spark, f"{table}/ledger", rows)
    ledger = BucketedTable(spark, f"{table}/ledger", LEDGER_SCHEMA, ["nino"])
    register = BucketedTable(spark, f"{table}/register", REGISTER_SCHEMA, ["nino"], ledger.buckets)
    changed = ledger.touched(rows)
    return register.replace(register_from_ledger(ledger.read(changed)), changed).read()


UPDATE = ("operation", "nino", "received_at", "email")
WAITING_UPDATES = (
    "request_id BIGINT, call STRUCT<operation: STRING, nino: STRING, received_at: TIMESTAMP, email: STRING>, reply STRUCT<status: INT>"
)
LATEST_UPDATES = "nino STRING, email STRING, request_id BIGINT, received_at TIMESTAMP"


def merge_email_updates(spark: SparkSession, table_dir: str, updates: DataFrame, others: DataFrame, replies: DataFrame) -> DataFrame:
    """Load email changes and replies, whichever of a pair comes first, and return the latest successful change per NINO.

    ``updates`` are accepted changes with an email, and ``others`` all further
    requests of the load, whose replies are of no use here.  The changes are
    written before the rows that still wait, so a load that stopped between
    them can be run again.
    """
    ignored = others.select("request_id", *[F.lit(None).cast("timestamp" if c == "received_at" else "string").alias(c) for c in UPDATE])
    rows = arrivals(updates.select("request_id", *UPDATE).union(ignored), replies, UPDATE, ("status",))
    paired = materialize(pair(read_current(spark, f"{table_dir}/waiting", WAITING_UPDATES).union(rows)))
    applied = paired.where("waiting = 0 and reply.status = 200").select("call.nino", "call.email", "request_id", "call.received_at")
    latest = BucketedTable(spark, f"{table_dir}/updates", LATEST_UPDATES, ["nino"]).merge(applied, ["nino"], F.struct("received_at", "request_id"))
    commit(paired.where("waiting = 1").drop("waiting"), f"{table_dir}/waiting")
    return latest.read()


def apply_email_updates(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """The account extract with each account's email replaced by its latest successful update.

    An update applies when it was accepted, got a 200 reply, carries an email
    and its cleaned NINO (case-sensitive) has an account.  The table keeps the
    latest update of every NINO and all that wait for a reply, so updates and
    replies may come in any number of loads, in any order and more than once.
    """
    table = table_dir or run_dir(spark, "accounts_with_emails")
    log = inputs.triaged(spark, tables_dir, columns=[*inputs.CALL_INPUT, "email"])
    applies = (F.col("operation") == "update_email") & (F.col("stage") == "accepted") & F.col("email").isNotNull()
    others = log.where(~applies).select("request_id")
    for name in ("account_queries", "claimant_checks"):
        others = others.union(read_table(spark, tables_dir, name).select("request_id"))
    latest = merge_email_updates(spark, table, log.where(applies), others, inputs.reply_deliveries(spark, tables_dir))
    update = latest.select("nino", F.struct("email", "request_id").alias("_update"))
    merged = inputs.extract(spark, tables_dir, "accounts").join(update, "nino", "left").select(
        "nino",
        F.coalesce("_update.email", "email").alias("email"),
        F.col("_update").isNotNull().alias("updated"),
        F.col("_update.request_id").alias("source_request_id"),
    )
    return commit(merged, f"{table}/accounts")


def merge_calls(spark: SparkSession, table_dir: str, calls: DataFrame, replies: DataFrame) -> DataFrame:
    """Load calls and replies into the call log, whichever of a pair comes first, and return the log.

    A call without a reply is in the log as "no reply" and is settled again
    when its reply is loaded; a reply without a call waits in a table of its
    own.  A call settled from a reply is left as it is.  Only the buckets of
    the log that hold a request of the load are read and rewritten.  The log is
    written before the waiting replies, so a load that stopped between them can
    be run again.
    """
    table = BucketedTable(spark, f"{table_dir}/calls", CALL_LOG_SCHEMA, ["request_id"])
    changed = table.touched(calls, replies)
    log = table.read(changed)
    waiting = read_current(spark, f"{table_dir}/waiting_replies", TABLES["replies"])
    answered = log.where(F.col("elapsed_ns").isNotNull()).select("request_id")
    known = call_requests(log.where(F.col("elapsed_ns").isNull()))
    open_calls = distinct_by_request(known.unionByName(calls)).join(answered, "request_id", "left_anti")
    open_replies = distinct_by_request(waiting.unionByName(replies.select(*waiting.columns))).join(answered, "request_id", "left_anti")
    settled = settle_calls(open_calls, open_replies).select(*CALL_LOG_COLUMNS)
    merged = table.replace(upsert(log, settled, ["request_id"], F.col("elapsed_ns").isNotNull()), changed)
    commit(open_replies.join(merged.read(changed).select("request_id"), "request_id", "left_anti"), f"{table_dir}/waiting_replies")
    return merged.read()


def call_log_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Keep the call log current as replies land, in the load of their call or in any other."""
    log = inputs.triaged(spark, tables_dir, columns=inputs.CALL_INPUT)
    calls = inputs.call_table(log, inputs.queries_log(spark, tables_dir), inputs.checks_log(spark, tables_dir))
    return merge_calls(spark, table_dir or run_dir(spark, "call_log_table"), calls, inputs.replies(spark, tables_dir))
