"""Jobs about people: who is linked to whom, what is on record of them, and what they need next.

Every function takes a SparkSession and the folder that holds the tables and
returns a DataFrame.  A few people, the monitoring NINO above all, send a large
share of all requests; none of these jobs gathers a person's requests in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.functions.text import NINO_TOKEN, nino_key
from intakeflow.operators.components import connected_components
from intakeflow.operators.export import export_submissions
from intakeflow.operators.reconcile import call_requests, settle_calls
from intakeflow.operators.running import LATEST, running
from intakeflow.operators.triage import materialize
from intakeflow.operators.validate import string_rule_sql
from intakeflow.plans import inputs
from intakeflow.plans.calls import people_of_requests
from intakeflow.schemas import APPLICATION_COLUMNS, APPLICATION_CONTRACT
from intakeflow.session import run_dir
from intakeflow.sources.tables import read_table

HALF_A_DAY = 36  # bits of a time in microseconds


def _keeps_rule(column: str, *path: str) -> Column:
    """Whether a cleaned text is there and keeps the contract's rule for it."""
    rule = APPLICATION_CONTRACT
    for name in path:
        rule = rule["properties"][name]
    return F.col(column).isNotNull() & (F.size(F.expr(string_rule_sql(column, rule, path[-1]))) == 0)


def linked_people(shared: DataFrame) -> DataFrame:
    """Groups of people connected through values they share, directly or through others.

    ``shared`` has a row for each ``nino`` and ``value``.  Every value links its
    people to the least of them, not to each other, so a value that many share
    costs no more than its rows.  Returns each ``nino`` of a group of two or
    more with ``group_nino``, the least one, and the number of ``people``.
    """
    shared = materialize(shared.distinct())
    hubs = shared.groupBy("value").agg(F.min("nino").alias("hub"))
    links = shared.join(hubs, "value").where("nino <> hub").select(F.col("nino").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(links).select(F.col("node").alias("nino"), F.col("component").alias("group_nino"))
    return groups.join(groups.groupBy("group_nino").agg(F.count("*").alias("people")), "group_nino").select("nino", "group_nino", "people")


def linked_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose applications give the same bank account or email, directly or through others.

    Every application that can be decoded counts.  Values that break the
    contract, such as a made-up sort code, link nobody.
    """
    bank = _keeps_rule("sort_code", "nbaDetails", "sortCode") & _keeps_rule("account_number", "nbaDetails", "accountNumber")
    values = F.array_compact(
        F.array(
            F.when(bank, F.concat(F.lit("bank "), "sort_code", F.lit(" "), "account_number")),
            F.when(_keeps_rule("email", "contactDetails", "email"), F.concat(F.lit("email "), "email")),
        )
    )
    log = inputs.triaged(spark, tables_dir, columns=["stage", "nino", "sort_code", "account_number", "email"]).where("stage not in ('no_json', 'decode')")
    shared = log.select(nino_key(F.col("nino")).alias("nino"), F.explode(values).alias("value"))
    return linked_people(shared.where("nino <> ''"))


def latest_before(events: DataFrame, notes: DataFrame, person: str, at: str) -> DataFrame:
    """Add to each event the person's latest ``note`` up to and including its time, if any.

    ``notes`` has the columns ``person`` and ``at`` too, and ``note``, a struct
    that begins with the time and what settles ties.  Events and notes are put
    in one table in the order of time, so they are never multiplied, however
    many of either a person has.
    """
    both = events.withColumn("note", F.lit(None).cast(notes.schema["note"].dataType)).withColumn("_event", F.lit(True))
    both = both.unionByName(notes.select(person, at, "note", F.lit(False).alias("_event")), allowMissingColumns=True)
    placed = running(both.withColumn("_at", F.unix_micros(at)), [person], "_at", {"note": (F.col("note"), LATEST)}, bits=HALF_A_DAY)
    return placed.where("_event").select(*events.columns, "note")


def eligibility_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each account created, the latest claimant answer that was asked for before the application.

    Accounts without such an answer were opened without evidence of eligibility.
    """
    created = inputs.settled_operation(spark, tables_dir, "create_account").where("outcome = 'created'").select("request_id", "nino", "received_at")
    checks = inputs.settled_operation(spark, tables_dir, "claimant_check").where("outcome = 'answered'")
    answer = F.struct(F.col("received_at").alias("checked_at"), F.col("request_id").alias("check_request_id"), "uc_claimant", "within_threshold")
    answers = checks.select(nino_key(F.col("nino")).alias("nino"), "received_at", answer.alias("note"))
    found = latest_before(created, answers, "nino", "received_at")
    return found.select("request_id", "nino", "note.check_request_id", "note.checked_at", "note.uc_claimant", "note.within_threshold")


def nino_record_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged record that mentions a NINO, for answering access and erasure requests.

    A request mentions the NINO it is about, however it is spelt, and like a
    reply every NINO-shaped token in its text, valid or not.
    """

    def tokens(*texts: str) -> Column:
        found = [F.coalesce(F.regexp_extract_all(text, F.lit(NINO_TOKEN), F.lit(0)), F.array().cast("array<string>")) for text in texts]
        return F.explode(F.array_distinct(F.transform(F.concat(*found), F.upper)))

    own = people_of_requests(spark, tables_dir).select(F.col("person").alias("nino"), "table_name", "request_id")
    bodies = read_table(spark, tables_dir, "intake_requests").select(tokens("body").alias("nino"), F.lit("intake_requests").alias("table_name"), "request_id")
    replies = read_table(spark, tables_dir, "replies").select(tokens("body", "exception").alias("nino"), F.lit("replies").alias("table_name"), "request_id")
    return own.where(F.col("nino").isNotNull()).union(bodies).union(replies).distinct()


def resubmission_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose account creation failed through no fault of their application, with the submission to send again.

    That is anyone with a failed call that the provider neither refused (400)
    nor answered with an account (201, 409), and no other call that got one.
    The latest such submission of each is written as a line of JSON.
    """
    log = inputs.triaged(spark, tables_dir, columns=[*inputs.CALL_INPUT, *APPLICATION_COLUMNS], operation="create_account").where("stage = 'accepted'")
    calls = settle_calls(call_requests(log), inputs.reply_deliveries(spark, tables_dir)).select("request_id", "nino", "received_at", "outcome", "reply_status")
    status = F.coalesce("reply_status", F.lit(0))
    is_open = (F.col("outcome") == "failed") & ~status.isin(201, 400)
    latest = F.max(F.when(is_open, F.struct("received_at", "request_id"))).alias("latest")
    people = calls.groupBy("nino").agg(latest, F.count_if(is_open).alias("open_calls"), F.count_if(status.isin(201, 409)).alias("accounts"))
    chosen = people.where("open_calls > 0 and accounts = 0").select("latest.request_id", "open_calls")
    out = run_dir(spark, "resubmission")
    again = export_submissions(log.join(chosen, "request_id")).select("nino", "request_id", "received_at", "open_calls", "payload_json")
    again.write.mode("error").parquet(f"{out}/people")
    stored = spark.read.parquet(f"{out}/people")
    stored.select("payload_json").write.mode("error").text(f"{out}/submissions")
    return stored


def account_extract_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that the provider reported as created or already there, against its own account extract."""
    calls = inputs.settled_operation(spark, tables_dir, "create_account").where("outcome in ('created', 'already_existed')")
    reported = calls.select("request_id", "nino", "outcome", F.col("account_number").alias("reply_number"))
    extract = inputs.extract(spark, tables_dir, "accounts").select("nino", F.col("account_number").alias("extract_number"), F.lit(True).alias("_there"))
    finding = F.when(F.col("_there").isNull(), "missing").when(F.col("reply_number") != F.coalesce("extract_number", F.lit("")), "number_differs").otherwise("agrees")
    return reported.join(extract, "nino", "left").select("request_id", "nino", "outcome", "reply_number", "extract_number", finding.alias("finding"))
