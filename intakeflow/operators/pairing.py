"""Pair calls with their replies, whichever comes first, and keep only those that still wait for the other.

A row stands for a request id and holds a ``call``, a ``reply`` or both.  New
rows and waiting ones are put in one table and grouped by request id, so a
pair is found without a join, and no row is looked at again once it is
paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.operators.reconcile import CALL_LOG_COLUMNS, decide, reply_fields

# What the call log needs of a call and of its reply; bodies are not kept.
LOGGED_CALL = ("operation", "received_at")
LOGGED_REPLY = ("reply_status", "elapsed_ns", "_reply_is_json", "_account_number", "_err_ok")


def arrivals(calls: DataFrame, replies: DataFrame, call_columns: tuple[str, ...] = LOGGED_CALL, reply_columns: tuple[str, ...] = LOGGED_REPLY) -> DataFrame:
    """One row per call and per reply: ``request_id``, ``call`` and ``reply``, one of the two being null.

    A request that was rejected comes as a call without an operation.
    """
    asked = calls.select("request_id", F.struct(*call_columns).alias("call"))
    answered = replies.select("request_id", F.struct(*reply_columns).alias("reply"))
    no_reply = F.lit(None).cast(answered.schema["reply"].dataType).alias("reply")
    no_call = F.lit(None).cast(asked.schema["call"].dataType).alias("call")
    return asked.select("request_id", "call", no_reply).union(answered.select("request_id", no_call, "reply"))


def logged_replies(replies: DataFrame) -> DataFrame:
    """What the call log needs of each reply; repeated deliveries stay."""
    return reply_fields(replies).select("request_id", *LOGGED_REPLY)


def pair(rows: DataFrame, **others) -> DataFrame:
    """One row per request id from waiting and new rows, without those of rejected requests.

    ``waiting`` is 1 for a row that lacks its call or its reply.  ``others``
    names further columns with the aggregates that make them.
    """
    paired = rows.groupBy("request_id").agg(F.max("call").alias("call"), F.max("reply").alias("reply"), *[how.alias(name) for name, how in others.items()])
    kept = paired.where(F.col("call").isNull() | F.col("call.operation").isNotNull())
    return kept.withColumn("waiting", (F.col("call").isNull() | F.col("reply").isNull()).cast("int"))


def with_call_log(paired: DataFrame) -> DataFrame:
    """Add the columns of the call log to rows of :func:`pair`; a call that still waits is settled as one without a reply."""
    flat = paired.select("*", *[f"call.{c}" for c in LOGGED_CALL], *[f"reply.{c}" for c in LOGGED_REPLY], F.col("reply").isNotNull().alias("has_reply"))
    # The decision tables also write texts, which the log does not hold.
    unused = ["resource", "reply_body", "reply_exception", "_err_id", "_err_msg", "_err_detail", "_uc_claimant", "_within"]
    flat = flat.withColumns({name: F.lit(None).cast("string") for name in unused})
    return decide(flat).select(*paired.columns, *[c for c in CALL_LOG_COLUMNS if c not in paired.columns])
