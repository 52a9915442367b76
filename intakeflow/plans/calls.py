"""Call jobs and reports: settling calls against replies, lookups, metrics and alerts.

Every function takes a SparkSession and the folder that holds the tables and
returns a DataFrame.  Jobs that write output write it under the session's
shared checkpoint folder (one new folder per run) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intakeflow.functions.durations import duration_label
from intakeflow.functions.text import PROBE_NINO, count_ninos, mask_ninos, nino_key
from intakeflow.operators import metrics
from intakeflow.operators.cleanse import flatten_query_params as flatten
from intakeflow.operators.export import export_claimant_requests as claimant_request_table
from intakeflow.operators.export import export_submissions as with_payload
from intakeflow.operators.lookup import check_claimants as claimant_flags
from intakeflow.operators.lookup import lookup_accounts as account_lookup
from intakeflow.operators.lookup import query_nino
from intakeflow.operators.reconcile import CALL_LOG_COLUMNS, call_requests, settle_calls
from intakeflow.operators.replies import decode_responses as reply_numbers
from intakeflow.operators.triage import materialize
from intakeflow.operators.validate import utc_date
from intakeflow.plans import inputs
from intakeflow.schemas import APPLICATION_COLUMNS
from intakeflow.session import configure, run_dir


def _count() -> Column:
    return F.count(F.lit(1))


def redact_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply bodies and failure texts with NINO-shaped tokens masked, and the number masked."""
    log = inputs.replies(spark, tables_dir)
    tokens = (count_ninos(F.col("body")) + count_ninos(F.col("exception"))).cast("int")
    return log.select(
        "request_id", mask_ninos(F.col("body")).alias("body"), mask_ninos(F.col("exception")).alias("exception"), tokens.alias("nino_tokens")
    )


def flatten_query_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per account query, parameter name and value position."""
    return flatten(inputs.queries_log(spark, tables_dir)).select("request_id", "resource", "name", "position", "value")


def decode_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account number of each reply body, or why it could not be read."""
    decoded = reply_numbers(inputs.replies(spark, tables_dir))
    return decoded.select("request_id", "account_number", F.col("decode_error").alias("error"))


def duration_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable round-trip time of every reply."""
    log = inputs.replies(spark, tables_dir)
    return log.select("request_id", "elapsed_ns", duration_label(F.col("elapsed_ns")).alias("label"))


def _settled(spark: SparkSession, tables_dir: str, operation: str) -> DataFrame:
    return inputs.settled_operation(spark, tables_dir, operation)


def reconcile_creations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted account creations settled against the provider's replies."""
    return _settled(spark, tables_dir, "create_account").select(
        "request_id", "outcome", "out_status", "account_number", "error_message_id", "error_message",
        "error_detail", "counted_error", "alert",
    )


def reconcile_email_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted email changes settled against the provider's replies."""
    return _settled(spark, tables_dir, "update_email").select(
        "request_id", "outcome", "out_status", "error_message_id", "error_message", "error_detail", "counted_error", "alert"
    )


def reconcile_account_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account queries settled against the provider's replies."""
    return _settled(spark, tables_dir, "query_account").select(
        "request_id", "outcome", "out_status", "out_body", "counted_error", "alert"
    )


def reconcile_claimant_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claimant checks settled against the agency's replies."""
    return _settled(spark, tables_dir, "claimant_check").select(
        "request_id", "outcome", "out_status", "uc_claimant", "within_threshold", "counted_error", "alert"
    )


def call_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the call log: one row per call to the provider or the agency."""
    calls = inputs.settled_calls(spark, tables_dir).select(*CALL_LOG_COLUMNS)
    out = run_dir(spark, "call_log")
    calls.write.mode("error").parquet(out)
    return spark.read.parquet(out)


def _intake_job(spark: SparkSession, tables_dir: str, operation: str, columns: list[str]) -> DataFrame:
    """Triage one intake operation, settle accepted requests and write submissions, quarantine and responses."""
    needed = [*inputs.CALL_INPUT, "error_message", "error_detail", *APPLICATION_COLUMNS]
    log = inputs.triaged(spark, tables_dir, columns=list(dict.fromkeys(needed)), operation=operation)
    settled = settle_calls(call_requests(log.where(F.col("stage") == "accepted")), inputs.reply_deliveries(spark, tables_dir))
    out = run_dir(spark, operation)
    with_payload(log.where(F.col("stage") == "accepted")).select("payload_json").write.mode("error").text(f"{out}/submissions")
    rejected = log.where(F.col("stage") != "accepted")
    rejected.select("request_id", "operation", "received_at", "stage", "error_message", "error_detail").write.mode("error").partitionBy(
        "stage"
    ).parquet(f"{out}/quarantine")
    answered = settled.select(
        "request_id", F.lit("accepted").alias("stage"), "out_status", "account_number", "error_message_id", "error_message", "error_detail"
    )
    refused = rejected.select(
        "request_id", "stage", F.lit(400).alias("out_status"), F.lit(None).cast("string").alias("account_number"),
        F.lit("").alias("error_message_id"), "error_message", "error_detail",
    )
    answered.unionByName(refused).select(*columns).write.mode("error").parquet(f"{out}/responses")
    return spark.read.parquet(f"{out}/responses")


def create_account_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole create-account job: the response each caller got, with submissions and quarantine written."""
    columns = ["request_id", "stage", "out_status", "account_number", "error_message_id", "error_message", "error_detail"]
    return _intake_job(spark, tables_dir, "create_account", columns)


def update_email_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole update-email job: the response each caller got, with changes and quarantine written."""
    columns = ["request_id", "stage", "out_status", "error_message_id", "error_message", "error_detail"]
    return _intake_job(spark, tables_dir, "update_email", columns)


def account_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole account-query job: flattened parameters and one response row per query, written."""
    queries = inputs.queries_log(spark, tables_dir)
    out = run_dir(spark, "account_query")
    flatten(queries).select("request_id", "resource", "name", "position", "value").write.mode("error").parquet(f"{out}/params")
    settled = settle_calls(call_requests(queries, "query_account"), inputs.reply_deliveries(spark, tables_dir))
    settled.select("request_id", "resource", "out_status", "out_body").write.mode("error").parquet(f"{out}/responses")
    return spark.read.parquet(f"{out}/responses")


def claimant_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole claimant-check job: outgoing request table and one response row per check, written."""
    checks = inputs.checks_log(spark, tables_dir)
    out = run_dir(spark, "claimant_check")
    claimant_request_table(checks).write.mode("error").json(f"{out}/requests")
    settled = settle_calls(call_requests(checks, "claimant_check"), inputs.reply_deliveries(spark, tables_dir))
    settled.select(
        "request_id", "nino", "transaction_id", "threshold", "out_status", "uc_claimant", "within_threshold", "out_body"
    ).write.mode("error").parquet(f"{out}/responses")
    return spark.read.parquet(f"{out}/responses")


def lookup_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account query matched to the account extract by its NINO."""
    matched = account_lookup(inputs.queries_log(spark, tables_dir), inputs.extract(spark, tables_dir, "accounts"))
    return matched.select("request_id", "resource", "nino", "found", "account_number", "balance", "closed_on")


def check_claimants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each claimant check answered from the claimant extract."""
    flags = claimant_flags(inputs.checks_log(spark, tables_dir), inputs.extract(spark, tables_dir, "claimants"))
    return flags.select("request_id", "nino", "threshold", "uc_claimant", "within_threshold")


def call_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per operation: calls, counted errors, exact latency statistics and the mean's label."""
    calls = materialize(inputs.settled_calls(spark, tables_dir).select("operation", "counted_error", "elapsed_ns"))
    return metrics.call_metrics(calls).select(
        "operation", "calls", "counted_errors", "timed", "min_ns", "mean_ns", "max_ns", "p50_ns", "p95_ns", "p99_ns", "mean_label"
    )


def alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls raising each alert with the first and last time."""
    return metrics.alert_summary(inputs.settled_calls(spark, tables_dir))


def reply_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per operation, reply status and whether a reply was logged."""
    calls = inputs.settled_calls(spark, tables_dir)
    return calls.groupBy("operation", F.col("reply_status").alias("status"), "has_reply").agg(_count().alias("calls"))


def latency_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 round-trip time per operation (rank error at most 0.0001 n)."""
    return metrics.approx_percentiles(inputs.settled_calls(spark, tables_dir))


def error_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted-error rate per operation and UTC hour of receipt."""
    calls = inputs.settled_calls(spark, tables_dir)
    hourly = calls.groupBy("operation", F.date_trunc("hour", "received_at").alias("hour")).agg(
        _count().alias("calls"), F.count_if(F.col("counted_error")).alias("counted_errors")
    )
    return hourly.withColumn("error_rate", F.col("counted_errors") / F.col("calls"))


def slowest_calls(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` slowest calls of each operation (ties by request_id), with duration labels.

    Ranked in two steps so no operation is ranked in one task: the best
    ``top`` of each (operation, hash bucket) first, then the best of those.
    """
    timed = inputs.settled_calls(spark, tables_dir).where(F.col("elapsed_ns").isNotNull())
    order = [F.col("elapsed_ns").desc(), F.col("request_id").asc()]
    bucket = F.pmod(F.xxhash64("request_id"), F.lit(256))
    local = timed.withColumn("_bucket", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("operation", "_bucket").orderBy(*order))
    )
    shortlist = local.where(F.col("_r") <= top)
    ranked = shortlist.withColumn("rank", F.row_number().over(Window.partitionBy("operation").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select(
        "operation", "rank", "request_id", "elapsed_ns", duration_label(F.col("elapsed_ns")).alias("label")
    )


def top_provider_errors(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The provider's most frequent own error ids on failed account creations."""
    created = _settled(spark, tables_dir, "create_account").where(F.col("provider_error"))
    counts = created.groupBy("error_message_id").agg(_count().alias("calls"))
    best = counts.orderBy(F.col("calls").desc(), F.col("error_message_id").asc_nulls_last()).limit(top)
    order = Window.orderBy(F.col("calls").desc(), F.col("error_message_id").asc_nulls_last())
    return best.select(F.row_number().over(order).alias("rank"), "error_message_id", "calls")


def alert_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts raised per UTC hour."""
    calls = inputs.settled_calls(spark, tables_dir).where(F.col("alert").isNotNull())
    return calls.groupBy("alert", F.date_trunc("hour", "received_at").alias("hour")).agg(_count().alias("calls"))


def daily_call_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and operation: calls, counted errors, alerts and exact p50 / p95; written as a table."""
    calls = inputs.settled_calls(spark, tables_dir).withColumn("day", utc_date(F.col("received_at")))
    calls = materialize(calls.select("day", "operation", "counted_error", "alert", "elapsed_ns"))
    base = calls.groupBy("day", "operation").agg(
        _count().alias("calls"),
        F.count_if(F.col("counted_error")).alias("counted_errors"),
        F.count("alert").alias("alerts"),
    )
    pct = metrics.exact_percentiles(calls, ["day", "operation"], "elapsed_ns", {"p50_ns": 0.5, "p95_ns": 0.95})
    report = base.join(pct, ["day", "operation"], "left")
    out = run_dir(spark, "daily_call_report")
    report.write.mode("error").parquet(out)
    return spark.read.parquet(out).select("day", "operation", "calls", "counted_errors", "alerts", "p50_ns", "p95_ns")


def creation_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account-creation results per outcome, caller status and failure message."""
    created = _settled(spark, tables_dir, "create_account")
    return created.groupBy("outcome", "out_status", "error_message").agg(
        _count().alias("calls"), F.count_if(F.col("counted_error")).alias("counted_errors")
    )


def reply_decode_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies per call operation, reply status and decoding error."""
    calls = inputs.settled_calls(spark, tables_dir).where(F.col("has_reply")).select("request_id", "operation")
    decoded = reply_numbers(inputs.replies(spark, tables_dir)).select("request_id", "status", "decode_error")
    joined = decoded.join(calls, "request_id")
    return joined.groupBy("operation", "status", F.col("decode_error").alias("error")).agg(_count().alias("replies"))


def missing_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls for which no reply was logged."""
    calls = inputs.settled_calls(spark, tables_dir)
    return calls.where(~F.col("has_reply")).select("request_id", "operation", "received_at")


def orphan_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies whose request id is in none of the request logs."""
    ids = (
        inputs.intake(spark, tables_dir).select("request_id")
        .unionByName(inputs.queries_log(spark, tables_dir).select("request_id"))
        .unionByName(inputs.checks_log(spark, tables_dir).select("request_id"))
    )
    return inputs.replies(spark, tables_dir).join(ids, "request_id", "left_anti").select("request_id", "status", "elapsed_ns")


def claimant_eligibility_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claimant checks per threshold and resulting flags."""
    return check_claimants(spark, tables_dir).groupBy("threshold", "uc_claimant", "within_threshold").agg(
        _count().alias("checks")
    )


def claimant_check_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids used by two or more claimant checks."""
    checks = inputs.checks_log(spark, tables_dir)
    grouped = checks.groupBy("transaction_id").agg(
        _count().alias("requests"),
        F.count_distinct(nino_key(F.col("nino"))).alias("distinct_ninos"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    return grouped.where(F.col("requests") >= 2)


def reply_extract_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claimant checks where the agency's answer differs from the claimant extract."""
    answered = _settled(spark, tables_dir, "claimant_check").where(F.col("outcome") == "answered").select(
        "request_id", F.col("uc_claimant").alias("reply_claimant"), F.col("within_threshold").alias("reply_within")
    )
    extract = check_claimants(spark, tables_dir).select(
        "request_id", F.col("uc_claimant").alias("extract_claimant"), F.col("within_threshold").alias("extract_within")
    )
    joined = answered.join(extract, "request_id")
    same = F.col("reply_claimant").eqNullSafe(F.col("extract_claimant")) & F.col("reply_within").eqNullSafe(F.col("extract_within"))
    return joined.where(~same)


def people_of_requests(spark: SparkSession, tables_dir: str, log: DataFrame | None = None) -> DataFrame:
    """Every request of the three logs with its person key (NINO without white space, upper case)."""
    log = log if log is not None else inputs.triaged(spark, tables_dir, columns=inputs.CALL_INPUT)
    intake = log.select(
        "request_id", F.lit("intake_requests").alias("table_name"), "operation", "received_at", "stage",
        nino_key(F.col("nino")).alias("person"),
    )
    queries = inputs.queries_log(spark, tables_dir).select(
        "request_id", F.lit("account_queries").alias("table_name"), F.lit("query_account").alias("operation"),
        "received_at", F.lit(None).cast("string").alias("stage"), query_nino(F.col("params")).alias("person"),
    )
    checks = inputs.checks_log(spark, tables_dir).select(
        "request_id", F.lit("claimant_checks").alias("table_name"), F.lit("claimant_check").alias("operation"),
        "received_at", F.lit(None).cast("string").alias("stage"), nino_key(F.col("nino")).alias("person"),
    )
    return intake.unionByName(queries).unionByName(checks)


def nino_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: applications, email changes, account queries, claimant checks, first and last time."""
    people = people_of_requests(spark, tables_dir).where(F.col("person").isNotNull())
    op = F.col("operation")
    return people.groupBy(F.col("person").alias("nino")).agg(
        F.count_if(op == "create_account").alias("creates"),
        F.count_if(op == "update_email").alias("updates"),
        F.count_if(op == "query_account").alias("queries"),
        F.count_if(op == "claimant_check").alias("checks"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )


def probe_traffic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each request log taken by the monitoring NINO."""
    people = people_of_requests(spark, tables_dir)
    grouped = people.groupBy("table_name").agg(
        _count().alias("requests"), F.count_if(F.col("person") == PROBE_NINO).alias("probe_requests")
    )
    return grouped.withColumn("share", F.col("probe_requests") / F.col("requests"))


def lookup_found_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account lookup hit rate per queried resource."""
    found = lookup_accounts(spark, tables_dir)
    return found.groupBy("resource").agg(
        _count().alias("queries"), F.count("nino").alias("with_nino"), F.count_if(F.col("found")).alias("found")
    )


def query_param_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parameter name: queries carrying it, values, empty lists and multi-valued lists."""
    params = inputs.queries_log(spark, tables_dir).select("request_id", F.explode("params").alias("p"))
    n = F.size(F.col("p.values"))
    return params.groupBy(F.col("p.name").alias("name")).agg(
        F.count_distinct("request_id").alias("requests"),
        F.sum(F.greatest(n, F.lit(0))).cast("long").alias("values"),
        F.count_if(n == 0).alias("empty_lists"),
        F.count_if(n >= 2).alias("multi_valued"),
    )


def application_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People reaching each step: claimant check, application, acceptance, account."""
    log = inputs.triaged(spark, tables_dir, columns=inputs.CALL_INPUT)
    people = people_of_requests(spark, tables_dir, log).where(F.col("person").isNotNull())
    applications = call_requests(log.where((F.col("stage") == "accepted") & (F.col("operation") == "create_account")))
    creates = settle_calls(applications, inputs.reply_deliveries(spark, tables_dir)).where(F.col("outcome").isin("created", "already_existed")).select("request_id", F.lit(True).alias("_account"))
    flagged = people.join(creates, "request_id", "left")
    op = F.col("operation")
    is_create = (op == "create_account") & (F.col("table_name") == "intake_requests")
    per_person = flagged.groupBy("person").agg(
        F.max((op == "claimant_check").cast("int")).alias("checked"),
        F.max(is_create.cast("int")).alias("applied"),
        F.max((is_create & (F.col("stage") == "accepted")).cast("int")).alias("accepted"),
        F.max(F.coalesce(F.col("_account"), F.lit(False)).cast("int")).alias("account"),
    )
    steps = ["checked", "applied", "accepted", "account"]
    aggs = []
    for i, step in enumerate(steps):
        prior = F.lit(True)
        for earlier in steps[: i + 1]:
            prior = prior & (F.col(earlier) == 1)
        aggs += [F.count_if(F.col(step) == 1).alias(f"{step}_people"), F.count_if(prior).alias(f"{step}_all")]
    totals = per_person.agg(*aggs)
    rows = [
        F.struct(F.lit(step).alias("step"), F.col(f"{step}_people").alias("people"), F.col(f"{step}_all").alias("people_all_prior"))
        for step in steps
    ]
    return totals.select(F.inline(F.array(*rows)))


def correlation_id_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation ids shared by two or more requests across the intake and query logs."""
    cols = ["request_id", "correlation_id", "received_at"]
    ids = inputs.intake(spark, tables_dir).select(*cols).unionByName(inputs.queries_log(spark, tables_dir).select(*cols))
    grouped = ids.where(F.col("correlation_id").isNotNull()).groupBy("correlation_id").agg(
        F.count_distinct("request_id").alias("requests"), F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )
    return grouped.where(F.col("requests") >= 2)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request ids logged more than once, per log, with the number of copies."""
    from intakeflow.sources.tables import read_table

    configure(spark)
    parts = []
    for name in ("intake_requests", "account_queries", "claimant_checks", "replies"):
        counts = read_table(spark, tables_dir, name).groupBy("request_id").agg(_count().alias("copies"))
        parts.append(counts.where(F.col("copies") >= 2).select(F.lit(name).alias("table_name"), "request_id", "copies"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests logged more than an hour after arrival, per log and UTC day of arrival."""
    parts = []
    for name, log in (
        ("intake_requests", inputs.intake(spark, tables_dir)),
        ("account_queries", inputs.queries_log(spark, tables_dir)),
        ("claimant_checks", inputs.checks_log(spark, tables_dir)),
    ):
        lag = (F.unix_micros("logged_at") - F.unix_micros("received_at")) / F.lit(1_000_000.0)
        late = log.select(F.lit(name).alias("table_name"), utc_date(F.col("received_at")).alias("day"), lag.alias("lag"))
        parts.append(late.where(F.col("lag") > 3600.0))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy("table_name", "day").agg(_count().alias("late_requests"), F.max("lag").alias("max_lag_seconds"))


def reply_latency_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact p50 / p95 / p99 round-trip time per operation and reply status (null for failed calls).

    Tells slow failures from slow successes: a timeout shows as a failed call
    with a long elapsed time, a slow provider as long 200s.
    """
    timed = inputs.settled_calls(spark, tables_dir).where(F.col("elapsed_ns").isNotNull())
    keyed = materialize(timed.select("operation", F.col("reply_status").alias("status"), "elapsed_ns"))
    counts = keyed.groupBy("operation", "status").agg(_count().alias("calls"))
    pct = metrics.exact_percentiles(keyed, ["operation", "status"], "elapsed_ns", {"p50_ns": 0.5, "p95_ns": 0.95, "p99_ns": 0.99})
    return counts.join(pct, counts["operation"].eqNullSafe(pct["operation"]) & counts["status"].eqNullSafe(pct["status"]), "left").select(
        counts["operation"], counts["status"], "calls", "p50_ns", "p95_ns", "p99_ns"
    )


def account_query_latency_by_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact p50 / p95 / p99 round-trip time of account queries per queried resource, to find slow endpoints."""
    queries = inputs.queries_log(spark, tables_dir).select("request_id", "resource")
    replies = inputs.replies(spark, tables_dir).select("request_id", "elapsed_ns")
    timed = materialize(queries.join(replies, "request_id", "left").select("resource", "elapsed_ns"))
    counts = timed.groupBy("resource").agg(_count().alias("queries"), F.count("elapsed_ns").alias("timed"), F.max("elapsed_ns").alias("max_ns"))
    pct = metrics.exact_percentiles(timed, ["resource"], "elapsed_ns", {"p50_ns": 0.5, "p95_ns": 0.95, "p99_ns": 0.99})
    return counts.join(pct, "resource", "left").select("resource", "queries", "timed", "p50_ns", "p95_ns", "p99_ns", "max_ns")
