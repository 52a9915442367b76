"""The nightly load: add newly logged requests and replies to lasting tables.

The tables lie in one folder, each load's part of a table in a subfolder
``v=<number>``:

- ``calls``: calls settled in the load, and all that still wait afterwards;
- ``submissions``: accepted applications as canonical JSON lines;
- ``quarantine``: rejected requests with their stage and reason;
- ``report``: one row per day loaded.

The report is written last, and a load counts only once its report is
complete.  What a stopped load has left in any table is passed over by readers
and by the next load, which starts from the same point, so it can stop
anywhere.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intakeflow.operators.export import export_submissions
from intakeflow.operators.merge import committed_versions, next_version
from intakeflow.operators.pairing import LOGGED_CALL, LOGGED_REPLY, arrivals, pair, with_call_log
from intakeflow.operators.reconcile import CALL_LOG_COLUMNS, CALL_LOG_SCHEMA, reply_fields
from intakeflow.operators.triage import materialize, triage_applications
from intakeflow.operators.validate import utc_date
from intakeflow.schemas import APPLICATION_COLUMNS
from intakeflow.session import configure, run_dir
from intakeflow.sources.tables import distinct_by_request, read_table

REPORT_SCHEMA = "load_date DATE, requests BIGINT, rejected BIGINT, calls BIGINT, settled BIGINT, waiting BIGINT"
TABLES = ("calls", "submissions", "quarantine", "report")
REQUEST_COLUMNS = ["request_id", "load_date", "operation", "received_at"]
TRIAGED_COLUMNS = [*REQUEST_COLUMNS, "stage", "error_message", "error_detail"]


def load_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """The report of all complete loads in ``table_dir``."""
    loads = committed_versions(spark, f"{table_dir}/report")
    if not loads:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).parquet(*[f"{table_dir}/report/v={n}" for n in loads])


def loaded_calls(spark: SparkSession, table_dir: str) -> DataFrame:
    """The call log of all complete loads; a call that still waits is settled as one without a reply."""
    loads = committed_versions(spark, f"{table_dir}/report")
    if not loads:
        return spark.createDataFrame([], CALL_LOG_SCHEMA)
    parts = spark.read.option("basePath", f"{table_dir}/calls").parquet(*[f"{table_dir}/calls/v={n}" for n in loads])
    current = (F.col("waiting") == 0) | ((F.col("v") == loads[-1]) & F.col("operation").isNotNull())
    return parts.where(current).select(*CALL_LOG_COLUMNS)


def load_new_days(spark: SparkSession, table_dir: str, tables_dir: str) -> None:
    """Load all days later than the last one loaded, in one go with the result of one load for each.

    A day is the UTC date of ``logged_at``; run this when the day is over, since
    a day of which any row was loaded is not read again.  Repeated deliveries
    are copies, time of logging included, so they fall into the same load.
    """
    configure(spark)
    loads = committed_versions(spark, f"{table_dir}/report")
    last = load_report(spark, table_dir).orderBy(F.desc("load_date")).first()

    def fresh(name: str) -> DataFrame:
        rows = read_table(spark, tables_dir, name)
        if last:
            rows = rows.where(F.col("logged_at") >= F.lit(last.load_date + timedelta(days=1)).cast("timestamp"))
        return rows.withColumn("load_date", utc_date(F.col("logged_at")))

    triaged = triage_applications(fresh("intake_requests")).select(*TRIAGED_COLUMNS, *APPLICATION_COLUMNS)
    intake = materialize(distinct_by_request(triaged))
    requests = intake.withColumn("operation", F.when(F.col("stage") == "accepted", F.col("operation"))).select(*REQUEST_COLUMNS)
    for name, operation in (("account_queries", "query_account"), ("claimant_checks", "claimant_check")):
        log = fresh(name).withColumn("operation", F.lit(operation))
        requests = requests.unionByName(distinct_by_request(log.select(*REQUEST_COLUMNS)))
    replies = reply_fields(fresh("reply_log"))

    number = next_version(spark, *[f"{table_dir}/{name}" for name in TABLES])
    accepted, rejected = intake.where("stage = 'accepted'"), intake.where("stage <> 'accepted'")
    export_submissions(accepted).select("payload_json").write.mode("error").text(f"{table_dir}/submissions/v={number}")
    quarantined = rejected.select("request_id", "operation", "received_at", "stage", "error_message", "error_detail")
    quarantined.write.mode("error").partitionBy("stage").parquet(f"{table_dir}/quarantine/v={number}")

    rows = arrivals(requests, replies, (*LOGGED_CALL, "load_date"), (*LOGGED_REPLY, "load_date"))
    if loads:
        before = spark.read.parquet(f"{table_dir}/calls/v={loads[-1]}").where("waiting = 1")
        rows = rows.unionByName(before.select(*rows.columns))
    paired = with_call_log(pair(rows).withColumn("load_date", F.greatest("call.load_date", "reply.load_date")))
    paired.write.mode("error").partitionBy("waiting").parquet(f"{table_dir}/calls/v={number}")

    settled = spark.read.schema(paired.schema).parquet(f"{table_dir}/calls/v={number}").where("waiting = 0")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    logged = requests.select("load_date", one.alias("requests"), F.col("operation").isNull().cast("long").alias("rejected"), none.alias("settled"))
    logged = logged.union(settled.select("load_date", none, none, one)).union(replies.select("load_date", none, none, none))
    days = logged.groupBy("load_date").agg(*[F.sum(name).alias(name) for name in ("requests", "rejected", "settled")])
    days = days.withColumn("calls", F.col("requests") - F.col("rejected"))
    so_far = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    waiting = F.sum(F.col("calls") - F.col("settled")).over(so_far) + (last.waiting if last else 0)
    report = days.withColumn("waiting", waiting).select("load_date", "requests", "rejected", "calls", "settled", "waiting")
    if not days.isEmpty():
        report.coalesce(1).write.mode("error").parquet(f"{table_dir}/report/v={number}")


def nightly_load_job(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Add each day's newly logged requests and replies to lasting tables, and report what was settled and what waits.

    ``table_dir`` names the folder of the tables; running it again with nothing
    new in the logs changes none of them.
    """
    table = table_dir or run_dir(spark, "nightly_load")
    load_new_days(spark, table, tables_dir)
    return load_report(spark, table)
