"""Whole intake triage: decode, clean, contract and birth-date checks, first failure wins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.operators.cleanse import normalize_applications
from intakeflow.operators.ingest import BAD_SHAPE, NO_JSON, ingest_applications
from intakeflow.functions import sql
from intakeflow.operators.validate import CONTRACT_PREFIX, CONTRACT_SUFFIX, string_rule_items, utc_date
from intakeflow.schemas import APPLICATION_CONTRACT, NESTED_FIELDS, ROOT_FIELDS

INVALID_DATA = "Invalid data found in request"
DOB_FUTURE = "FEATURE outgoing-json-validation: Date of birth in the future"
DOB_BEFORE_1800 = "FEATURE outgoing-json-validation: Date of birth before 1800"

STAGES = ("no_json", "decode", "contract", "dob_future", "dob_before_1800", "accepted")

# Raw decoded fields kept beside their cleaned forms (prefixed raw_) for reports.
RAW_KEPT = ("nino", "country_code", "sort_code")


def _record_value(column: str) -> str:
    if column == "date_of_birth":
        return "date_format(date_of_birth, 'yyyyMMdd')"
    return sql.ident(column)


def cleaned_record_violations(contract: dict = APPLICATION_CONTRACT) -> Column:
    """Contract items broken by the cleaned record as it would be serialised.

    Every field of a decoded record is a string (the birth date as yyyyMMdd)
    with its required keys present and unknown keys dropped, so only the
    length and pattern rules can fail; absent optionals are not checked.
    """
    items = []
    props = contract["properties"]
    for spec in ROOT_FIELDS:
        if spec.kind == "object":
            sub = props[spec.json_name]["properties"]
            for inner in NESTED_FIELDS[spec.json_name]:
                items.extend(string_rule_items(sql.ident(inner.column), sub[inner.json_name], f"{spec.json_name}.{inner.json_name}"))
        else:
            items.extend(string_rule_items(_record_value(spec.column), props[spec.json_name], spec.json_name))
    # Unlike array_compact and array_sort, these functions leave the rules to compiled code.
    return F.expr(f"sort_array(array_except({sql.array_of(items, 'string')}, array(CAST(NULL AS string))))")


def triage_applications(df: DataFrame, validate: bool = True, body_col: str = "body", as_of: Column | None = None) -> DataFrame:
    """Label each request with the first stage it fails, keeping the input and the cleaned fields.

    Stages in order: ``no_json`` and ``decode`` (decoding), ``contract`` (the
    cleaned record breaks the contract), ``dob_future`` (birth date after the
    UTC date of ``received_at``, or after ``as_of``), ``dob_before_1800``, else
    ``accepted``.  With ``validate=False`` the contract and birth-date stages
    are skipped.  Adds ``stage``, ``error_message``, ``error_detail``,
    ``status`` (400 when rejected), the cleaned application columns (``nino``
    is the cleaned NINO once decoded) and ``raw_nino``, ``raw_country_code``,
    ``raw_sort_code`` as decoded.

    Filter the result only after materialising it (:func:`materialize`):
    a predicate on ``stage`` pushed into the rule projections would repeat
    the whole rule tree for every reference.
    """
    ingested = ingest_applications(df, body_col)
    kept_raw = ingested.withColumns({f"raw_{name}": F.col(name) for name in RAW_KEPT})
    decoded = normalize_applications(kept_raw)
    decode_stage = F.when(F.col("error") == NO_JSON, "no_json").when(F.col("error") == BAD_SHAPE, "decode")
    if validate:
        checked = decoded.withColumn(
            "contract_items", F.when(F.col("error").isNull(), cleaned_record_violations())
        )
        today = as_of if as_of is not None else utc_date(F.col("received_at"))
        dob = F.col("date_of_birth")
        stage = (
            decode_stage.when(F.size("contract_items") > 0, "contract")
            .when(dob > today, "dob_future")
            .when(F.year(dob) < 1800, "dob_before_1800")
            .otherwise("accepted")
        )
    else:
        checked = decoded.withColumn("contract_items", F.lit(None).cast("array<string>"))
        stage = decode_stage.otherwise("accepted")
    staged = checked.withColumn("stage", stage)
    s = F.col("stage")
    message = (
        F.when(s == "no_json", NO_JSON)
        .when(s == "decode", BAD_SHAPE)
        .when(s.isin("contract", "dob_future", "dob_before_1800"), INVALID_DATA)
    )
    detail = (
        F.when(s.isin("no_json", "decode"), F.col("error_detail"))
        .when(s == "contract", F.concat(F.lit(CONTRACT_PREFIX), F.array_join("contract_items", ","), F.lit(CONTRACT_SUFFIX)))
        .when(s == "dob_future", DOB_FUTURE)
        .when(s == "dob_before_1800", DOB_BEFORE_1800)
    )
    return staged.withColumns(
        {
            "error_message": message,
            "error_detail": detail,
            "status": F.when(s != "accepted", F.lit(400)),
        }
    )


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` as a Parquet table in a new folder under the shared work folder and read it back.

    Triage is the costly step that every writer and report reads; storing it
    once keeps it from being recomputed per consumer, survives the loss of an
    executor, cuts the lineage, and stops the optimizer from pushing filters
    into the rules.  As Parquet, consumers read only their columns and push
    filters such as the stage into the scan.
    """
    from intakeflow.session import run_dir

    spark = df.sparkSession
    folder = run_dir(spark, "stored")
    df.write.mode("error").parquet(folder)
    return spark.read.parquet(folder)
