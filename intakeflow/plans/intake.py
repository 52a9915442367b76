"""Intake jobs and reports: decoding, cleaning, contract checks, triage and exports.

Every function takes a SparkSession and the folder that holds the tables and
returns a DataFrame.  Jobs that write output write it under the session's
shared checkpoint folder (one new folder per run) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.functions.text import count_ninos, mask_ninos
from intakeflow.operators.cleanse import BANK_COLUMNS
from intakeflow.operators.export import export_claimant_requests as claimant_request_table
from intakeflow.operators.export import export_submissions as with_payload
from intakeflow.operators.ingest import ingest_applications as decode
from intakeflow.operators.validate import check_birth_dates as birth_date_checks
from intakeflow.operators.validate import utc_date
from intakeflow.operators.validate import validate_contract as contract_checks
from intakeflow.plans import inputs
from intakeflow.sources.tables import distinct_by_request
from intakeflow.schemas import APPLICATION_COLUMNS, CONTACT_FIELDS, BANK_FIELDS, ROOT_FIELDS
from intakeflow.session import run_dir

TRIAGE_COLUMNS = ["request_id", "operation", "stage", "error_message", "error_detail", "nino"]


def ingest_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every distinct intake request body into raw application columns with an error label."""
    decoded = decode(inputs.raw_intake(spark, tables_dir))
    return distinct_by_request(decoded.select("request_id", "error", *APPLICATION_COLUMNS))


def normalize_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned application fields of every request whose body decodes."""
    log = inputs.triaged(spark, tables_dir, columns=["request_id", "error", *APPLICATION_COLUMNS])
    return log.where(F.col("error").isNull()).select("request_id", *APPLICATION_COLUMNS)


def normalize_bank_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned bank details of every decoded request that carries them."""
    log = inputs.triaged(spark, tables_dir, columns=["request_id", "error", *BANK_COLUMNS])
    return log.where(F.col("error").isNull() & F.col("sort_code").isNotNull()).select("request_id", *BANK_COLUMNS)


def validate_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contract rule each raw JSON body breaks, as sorted path:keyword items."""
    checked = contract_checks(inputs.raw_intake(spark, tables_dir))
    return distinct_by_request(checked.select("request_id", "valid", "violations"))


def check_birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first birth-date problem of each JSON object body, judged on the UTC day of receipt."""
    return distinct_by_request(birth_date_checks(inputs.raw_intake(spark, tables_dir)).select("request_id", "dob_check"))


def _write_triage(log: DataFrame, out: str) -> DataFrame:
    """Write accepted rows to one table and quarantined rows partitioned by stage to another."""
    log.where(F.col("stage") == "accepted").select(*TRIAGE_COLUMNS).write.mode("error").parquet(f"{out}/accepted")
    quarantine = log.where(F.col("stage") != "accepted").select(*TRIAGE_COLUMNS)
    quarantine.write.mode("error").partitionBy("stage").parquet(f"{out}/quarantine")
    spark = log.sparkSession
    accepted = spark.read.parquet(f"{out}/accepted")
    quarantined = spark.read.parquet(f"{out}/quarantine")
    return accepted.unionByName(quarantined.select(*TRIAGE_COLUMNS))


def triage_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triage every intake request and write the accepted and quarantined tables."""
    log = inputs.triaged(spark, tables_dir, columns=TRIAGE_COLUMNS)
    return _write_triage(log, run_dir(spark, "triage"))


def triage_unvalidated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triage with contract and birth-date checks switched off: decode and clean only."""
    log = inputs.triaged(spark, tables_dir, validate=False, columns=TRIAGE_COLUMNS)
    return _write_triage(log, run_dir(spark, "triage_unvalidated"))


def triage_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per operation and triage stage."""
    log = inputs.triaged(spark, tables_dir, columns=["operation", "stage"])
    return log.groupBy("operation", "stage").agg(F.count(F.lit(1)).alias("requests"))


def export_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each accepted application as the canonical JSON record the provider receives."""
    log = inputs.triaged(spark, tables_dir, columns=["request_id", "stage", *APPLICATION_COLUMNS])
    records = with_payload(log.where(F.col("stage") == "accepted")).select("request_id", "payload_json")
    out = run_dir(spark, "submissions")
    records.write.mode("error").parquet(f"{out}/by_request")
    records = spark.read.parquet(f"{out}/by_request")
    records.select("payload_json").write.mode("error").text(f"{out}/records")
    return records


def export_claimant_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the outgoing claimant check table as JSON lines."""
    table = claimant_request_table(inputs.checks_log(spark, tables_dir))
    out = run_dir(spark, "claimant_requests")
    table.write.mode("error").json(out)
    schema = "request_id BIGINT, nino STRING, system_id STRING, threshold_amount STRING, transaction_id STRING"
    return spark.read.schema(schema).json(out)


def rejections_by_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per calling system, payload version and triage stage."""
    log = inputs.triaged(spark, tables_dir, columns=["system_id", "version", "stage"])
    return log.groupBy("system_id", "version", "stage").agg(F.count(F.lit(1)).alias("requests"))


def rejections_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected requests per UTC day of receipt, operation and failing stage."""
    log = inputs.triaged(spark, tables_dir, columns=["received_at", "operation", "stage"])
    rejected = log.where(F.col("stage") != "accepted")
    return rejected.groupBy(utc_date(F.col("received_at")).alias("day"), "operation", "stage").agg(
        F.count(F.lit(1)).alias("requests")
    )


def sort_code_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort-code spellings as sent (digits as d, letters as a) and how many clean to dd-dd-dd."""
    log = inputs.triaged(spark, tables_dir, columns=["error", "raw_sort_code", "sort_code"])
    decoded = log.where(F.col("error").isNull() & F.col("raw_sort_code").isNotNull())
    shape = F.regexp_replace(F.regexp_replace("raw_sort_code", "[A-Za-z]", "a"), "[0-9]", "d")
    valid = F.col("sort_code").rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{2}\z")
    return decoded.groupBy(shape.alias("shape")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(valid).alias("valid")
    )


def country_code_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country codes as sent and as cleaned."""
    log = inputs.triaged(spark, tables_dir, columns=["error", "raw_country_code", "country_code"])
    decoded = log.where(F.col("error").isNull())
    return decoded.groupBy(F.col("raw_country_code").alias("raw_code"), F.col("country_code").alias("clean_code")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def nino_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People (cleaned NINO) whose accepted applications give two or more birth dates."""
    log = inputs.triaged(spark, tables_dir, columns=["stage", "nino", "date_of_birth"])
    accepted = log.where(F.col("stage") == "accepted")
    per_nino = accepted.groupBy("nino").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("date_of_birth").alias("birth_dates"),
        F.min("date_of_birth").alias("earliest_dob"),
        F.max("date_of_birth").alias("latest_dob"),
    )
    return per_nino.where(F.col("birth_dates") >= 2)


def _nonempty(name: str) -> Column:
    """The array column, null when empty.

    Naming the column twice keeps the optimizer from copying the rule
    expression that builds it into the generator, so the rules stay in their
    own projection and are evaluated once per row.
    """
    return F.when(F.size(name) > 0, F.col(name))


def contract_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per violated contract item."""
    checked = distinct_by_request(contract_checks(inputs.raw_intake(spark, tables_dir)).select("request_id", "violation_items"))
    items = checked.select("request_id", F.explode(_nonempty("violation_items")).alias("item"))
    return items.groupBy("item").agg(F.count_distinct("request_id").alias("requests"))


def decode_error_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per failing field path and kind among bodies of the wrong shape."""
    decoded = distinct_by_request(decode(inputs.raw_intake(spark, tables_dir)).select("request_id", "decode_failures"))
    # Bodies of the wrong shape are exactly those with failures listed.
    failures = decoded.select("request_id", F.explode(_nonempty("decode_failures")).alias("f"))
    return failures.groupBy(F.col("f.path").alias("path"), F.col("f.kind").alias("kind")).agg(
        F.count_distinct("request_id").alias("requests")
    )


def _keys_of(name: str, keys: Column) -> Column:
    """Each key together with the object that holds it."""
    return F.transform(keys, lambda key: F.struct(F.lit(name).alias("object"), key.alias("key")))


def extra_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per object and unknown key."""
    from intakeflow.functions.json import json_type, parse_json_exact

    log = inputs.raw_intake(spark, tables_dir).select("request_id", parse_json_exact(F.col("body")).alias("_doc"))
    docs = log.where(json_type(F.col("_doc")) == "object")
    groups = [("$", "$", [f.json_name for f in ROOT_FIELDS]), ("contactDetails", "$.contactDetails", [f.json_name for f in CONTACT_FIELDS]), ("nbaDetails", "$.nbaDetails", [f.json_name for f in BANK_FIELDS])]
    parts = []
    for name, path, known in groups:
        keys = F.map_keys(F.try_variant_get(F.col("_doc"), path, "map<string,variant>"))
        parts.append(_keys_of(name, F.array_except(keys, F.array(*[F.lit(k) for k in known]))))
    exploded = docs.select("request_id", F.explode(F.concat(*[F.coalesce(p, F.array().cast("array<struct<object:string,key:string>>")) for p in parts])).alias("e"))
    return exploded.groupBy(F.col("e.object").alias("object"), F.col("e.key").alias("key")).agg(
        F.count_distinct("request_id").alias("requests")
    )


def redact_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined requests with every NINO-shaped token in the raw body masked; written as a table."""
    rejected_body = F.when(F.col("stage") != "accepted", F.col("body"))
    derived = {"masked_body": mask_ninos(rejected_body), "nino_tokens": count_ninos(rejected_body)}
    log = inputs.triaged(spark, tables_dir, columns=["request_id", "stage", *derived], derived=derived)
    masked = log.where(F.col("stage") != "accepted").select("request_id", "stage", *derived)
    out = run_dir(spark, "quarantine_masked")
    masked.write.mode("error").parquet(out)
    return spark.read.parquet(out)



def intake_payload_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request body sizes in bytes per operation and triage stage: count, min, exact median and p95, max.

    Shows which stages oversized or empty bodies end in, and sizes partitions
    for the decoding stage.
    """
    from intakeflow.operators.metrics import exact_percentiles

    size = {"bytes": F.octet_length("body").cast("long")}
    sized = inputs.triaged(spark, tables_dir, columns=["operation", "stage", "bytes"], derived=size)
    base = sized.groupBy("operation", "stage").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("bytes").alias("with_body"),
        F.min("bytes").alias("min_bytes"),
        F.max("bytes").alias("max_bytes"),
    )
    pct = exact_percentiles(sized, ["operation", "stage"], "bytes", {"p50_bytes": 0.5, "p95_bytes": 0.95})
    return base.join(pct, ["operation", "stage"], "left")


def quarantine_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined requests per UTC week, operation and reason, to see which rules start failing after a caller changes.

    The reasons are the broken contract items, the fields that could not be
    decoded, or else the stage itself; a request with several counts under each.
    """
    stage = F.col("stage")
    failures = F.transform("decode_failures", lambda f: F.concat_ws(":", f["path"], f["kind"]))
    items = F.when(stage == "contract", F.col("contract_items")).when(stage == "decode", F.array_distinct(failures)).otherwise(F.array(stage))
    week = F.to_date(F.date_trunc("week", utc_date(F.col("received_at"))))
    log = inputs.triaged(spark, tables_dir, columns=["operation", "stage", "week", "items"], derived={"week": week, "items": items}).where("stage <> 'accepted'")
    return log.select("week", "operation", F.explode("items").alias("item")).groupBy("week", "operation", "item").agg(F.count("*").alias("requests"))
