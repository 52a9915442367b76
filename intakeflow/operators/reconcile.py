"""Settle each outgoing call against the reply log: outcome, caller status, error counter and alert.

Over tables, pairing a request with its reply is a left equi-join on
request_id.  All four operations are settled in one join: the requests are
put in one table, joined once to the deduplicated replies, and each
operation's decision table is applied by ``operation``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.functions.json import json_type, parse_json_exact
from intakeflow.functions.text import mask_ninos
from intakeflow.sources.tables import distinct_by_request

# Alert subjects per operation.
SUBJECTS = {
    "create_account": "create account",
    "update_email": "update email",
    "query_account": "query account",
    "claimant_check": "uc claimant check",
}
STATUS_ALERT = "Received unexpected http status in response to "
CALL_ALERT = "Failed to make call to "

CREATE_CALL_FAILED = "Encountered error while trying to create account"
CREATE_NO_NUMBER = "account created but no account number was returned"
BAD_REQUEST = "Bad request"
SERVER_ERROR = "Server error"
EMAIL_DETAIL = "Could not update email"
NO_REPLY = "no reply"

CALL_COLUMNS = ["request_id", "operation", "received_at", "resource", "nino", "transaction_id", "threshold"]

SETTLED_COLUMNS = [
    "outcome", "out_status", "account_number", "error_message_id", "error_message", "error_detail",
    "counted_error", "alert", "out_body", "uc_claimant", "within_threshold",
]


def call_requests(df: DataFrame, operation: str | None = None) -> DataFrame:
    """Project a request log onto the common call columns, filling those it lacks with nulls."""
    out = df
    if operation is not None:
        out = out.withColumn("operation", F.lit(operation))
    types = {"resource": "string", "nino": "string", "transaction_id": "string", "threshold": "double"}
    for name, kind in types.items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast(kind))
    return out.select(*CALL_COLUMNS)


def reply_fields(replies: DataFrame) -> DataFrame:
    """Replies renamed for pairing with calls, with all that the decision tables read from their bodies.

    Other columns stay.  Each body is parsed once.  Columns that a job does not use are never
    worked out, so a job that needs no body moves none.
    """
    doc = F.col("_doc")

    def text(value: Column) -> Column:
        return F.when(json_type(value) == "string", F.try_variant_get(value, "$", "string"))

    def member(of: Column, name: str) -> Column:
        return F.try_variant_get(of, f"$.{name}", "variant")

    error = member(doc, "error")
    named = replies.withColumn("_doc", parse_json_exact(F.col("body"))).select(
        "request_id",
        F.col("status").alias("reply_status"),
        F.col("body").alias("reply_body"),
        F.col("exception").alias("reply_exception"),
        "elapsed_ns",
        F.lit(True).alias("has_reply"),
        doc.isNotNull().alias("_reply_is_json"),
        text(member(doc, "accountNumber")).alias("_account_number"),
        text(member(doc, "ucClaimant")).alias("_uc_claimant"),
        text(member(doc, "withinThreshold")).alias("_within"),
        json_type(member(error, "errorMessageId")).alias("_err_id_kind"),
        text(member(error, "errorMessageId")).alias("_err_id"),
        text(member(error, "errorMessage")).alias("_err_msg"),
        text(member(error, "errorDetail")).alias("_err_detail"),
        *[c for c in replies.columns if c not in ("request_id", "status", "body", "exception", "elapsed_ns")],
    )
    ok_id = F.coalesce(F.col("_err_id_kind").isin("string", "void"), F.lit(True))
    return named.withColumn("_err_ok", F.col("_err_msg").isNotNull() & F.col("_err_detail").isNotNull() & ok_id).drop("_err_id_kind")


def _failure_text() -> Column:
    return F.when(F.col("has_reply"), F.coalesce(F.col("reply_exception"), F.lit(""))).otherwise(F.lit(NO_REPLY))


def _row(outcome, status, counted, alert, number=None, mid=None, msg=None, detail=None, body=None, claimant=None, within=None):
    def lit(v, kind="string"):
        return v if isinstance(v, Column) else F.lit(v).cast(kind)

    return {
        "outcome": lit(outcome),
        "out_status": lit(status, "int"),
        "account_number": lit(number),
        "error_message_id": lit(mid),
        "error_message": lit(msg),
        "error_detail": lit(detail),
        "counted_error": lit(counted, "boolean"),
        "alert": lit(alert),
        "out_body": lit(body),
        "uc_claimant": lit(claimant),
        "within_threshold": lit(within),
    }


def _decide(cases: list[tuple[Column, dict]]) -> dict[str, Column]:
    out = {}
    for name in SETTLED_COLUMNS:
        expr = None
        for cond, row in cases:
            expr = F.when(cond, row[name]) if expr is None else expr.when(cond, row[name])
        out[name] = expr
    return out


def _create_cases() -> list[tuple[Column, dict]]:
    subject = SUBJECTS["create_account"]
    status = F.col("reply_status")
    number = F.col("_account_number")
    err_ok = F.col("_err_ok")
    return [
        (status.isNull(), _row("failed", 500, True, CALL_ALERT + subject, msg=CREATE_CALL_FAILED, detail=_failure_text())),
        ((status == 201) & number.isNotNull(), _row("created", 201, False, None, number=number)),
        (status == 201, _row("failed", 500, False, None, msg=CREATE_NO_NUMBER, detail="")),
        (status == 409, _row("already_existed", 409, False, None)),
        ((status == 400) & err_ok, _row("failed", 500, True, STATUS_ALERT + subject, mid=F.col("_err_id"), msg=F.col("_err_msg"), detail=F.col("_err_detail"))),
        (status == 400, _row("failed", 500, True, STATUS_ALERT + subject, mid="", msg=BAD_REQUEST, detail="")),
        (F.lit(True), _row("failed", 500, True, STATUS_ALERT + subject, mid="", msg=SERVER_ERROR, detail="")),
    ]


def _update_cases() -> list[tuple[Column, dict]]:
    subject = SUBJECTS["update_email"]
    status = F.col("reply_status")
    status_text = F.concat(
        F.lit("Received unexpected status "), status.cast("string"),
        F.lit(" from the provider while updating email. Body was: "), F.coalesce(mask_ninos(F.col("reply_body")), F.lit("")),
    )
    call_text = F.concat(F.lit("Call to update email failed: "), _failure_text())
    return [
        (status == 200, _row("updated", 200, False, None)),
        (status.isNotNull(), _row("failed", 500, True, STATUS_ALERT + subject, mid="", msg=status_text, detail=EMAIL_DETAIL)),
        (F.lit(True), _row("failed", 500, True, CALL_ALERT + subject, mid="", msg=call_text, detail=EMAIL_DETAIL)),
    ]


def _query_cases() -> list[tuple[Column, dict]]:
    subject = SUBJECTS["query_account"]
    status = F.col("reply_status")
    prefix = F.concat(F.lit("Could not retrieve "), F.coalesce(F.col("resource"), F.lit("")), F.lit(" due to : "))
    status_text = F.concat(
        prefix, F.lit("unexpected status "), status.cast("string"), F.lit(", body: "),
        F.coalesce(mask_ninos(F.col("reply_body")), F.lit("")),
    )
    call_text = F.concat(prefix, _failure_text())
    return [
        (status.isin(200, 400), _row("passed", status, False, None, body=F.col("reply_body"))),
        (status.isNotNull(), _row("failed", 500, False, None, body=status_text)),
        (F.lit(True), _row("failed", 500, True, CALL_ALERT + subject, body=call_text)),
    ]


def _claimant_cases() -> list[tuple[Column, dict]]:
    subject = SUBJECTS["claimant_check"]
    status = F.col("reply_status")
    answered = (status == 200) & F.col("_reply_is_json")
    return [
        (answered, _row("answered", 200, False, None, body=F.col("reply_body"), claimant=F.col("_uc_claimant"), within=F.col("_within"))),
        ((status == 200) | status.isNull(), _row("failed", 500, True, CALL_ALERT + subject, body="")),
        (F.lit(True), _row("failed", 500, True, STATUS_ALERT + subject, body="")),
    ]


def settle_calls(calls: DataFrame, replies: DataFrame) -> DataFrame:
    """Join calls (see :func:`call_requests`) to replies, repeated deliveries or not, and settle them (see :func:`decide`)."""
    return decide(calls.join(distinct_by_request(reply_fields(replies)), "request_id", "left"))


def decide(joined: DataFrame) -> DataFrame:
    """Apply each operation's decision table to calls beside the fields of their reply (see :func:`reply_fields`).

    Adds ``outcome``, ``out_status``, ``account_number``, the failure triple
    (``error_message_id``, ``error_message``, ``error_detail``; "" kept apart
    from null), ``counted_error``, ``alert``, ``out_body``, ``uc_claimant``,
    ``within_threshold``, ``provider_error`` (a create failure carrying the
    provider's own error triple), ``reply_status``, ``has_reply`` and
    ``elapsed_ns``.
    A call with no reply row is a failed call with text "no reply".
    """
    joined = joined.withColumn("has_reply", F.coalesce("has_reply", F.lit(False)))
    op = F.col("operation")
    per_op = {
        "create_account": _decide(_create_cases()),
        "update_email": _decide(_update_cases()),
        "query_account": _decide(_query_cases()),
        "claimant_check": _decide(_claimant_cases()),
    }
    columns = {}
    for name in SETTLED_COLUMNS:
        expr = None
        for operation, decided in per_op.items():
            expr = F.when(op == operation, decided[name]) if expr is None else expr.when(op == operation, decided[name])
        columns[name] = expr
    columns["provider_error"] = F.coalesce((op == "create_account") & (F.col("reply_status") == 400) & F.col("_err_ok"), F.lit(False))
    helpers = [c for c in joined.columns if c.startswith("_")]
    return joined.withColumns(columns).drop(*helpers)


CALL_LOG_COLUMNS = ["request_id", "operation", "received_at", "out_status", "counted_error", "alert", "elapsed_ns"]
CALL_LOG_SCHEMA = "request_id BIGINT, operation STRING, received_at TIMESTAMP, out_status INT, counted_error BOOLEAN, alert STRING, elapsed_ns BIGINT"


def call_log(settled: DataFrame) -> DataFrame:
    """The call log: one row per settled call with its caller status, error counter, alert and timing."""
    return settled.select(*CALL_LOG_COLUMNS)


def reconcile_creations(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Settle accepted create-account requests against the provider's replies."""
    return settle_calls(call_requests(requests, "create_account"), replies)


def reconcile_email_updates(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Settle accepted email changes against the provider's replies."""
    return settle_calls(call_requests(requests, "update_email"), replies)


def reconcile_account_queries(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Settle account queries against the provider's replies."""
    return settle_calls(call_requests(requests, "query_account"), replies)


def reconcile_claimant_checks(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Settle claimant checks against the agency's replies."""
    return settle_calls(call_requests(requests, "claimant_check"), replies)
