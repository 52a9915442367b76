"""Cleaning of decoded applications and bank details, NINO masking, and query parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.functions.text import clean, count_ninos, mask_ninos, squeeze

# Fields cleaned (tabs and line breaks to spaces, trimmed, space runs collapsed).
CLEANED = ["forename", "surname", "address1", "address2", "address3", "address4", "address5"]
# Fields squeezed (cleaned, then every space deleted).
SQUEEZED = ["nino", "postcode", "communication_preference", "registration_channel"]
BANK_COLUMNS = ["sort_code", "account_number", "roll_number", "account_name"]


def clean_country_code(col: Column) -> Column:
    """Squeeze, drop one trailing hyphen plus letters (GB-ENG gives GB), then null for 'other' in any case."""
    code = F.regexp_replace(squeeze(col), r"-[A-Za-z]+\z", "")
    return F.when(F.lower(code) != "other", code)


def clean_sort_code(col: Column) -> Column:
    """Squeeze, delete '-' and '_', then pairs from the left joined by '-' (12345 gives 12-34-5)."""
    digits = F.translate(squeeze(col), "-_", "")
    return F.regexp_replace(digits, r"(?s)(.{2})(?=.)", "$1-")


def normalize_bank_details(df: DataFrame) -> DataFrame:
    """Clean the bank columns in place: sort code regrouped, account and roll numbers squeezed, name cleaned.

    Applying it to its own output changes nothing.
    """
    return df.withColumns(
        {
            "sort_code": clean_sort_code(F.col("sort_code")),
            "account_number": squeeze(F.col("account_number")),
            "roll_number": squeeze(F.col("roll_number")),
            "account_name": clean(F.col("account_name")),
        }
    )


def normalize_applications(df: DataFrame) -> DataFrame:
    """Clean decoded application columns in place.

    Names and address lines are cleaned; NINO, postcode, communication
    preference and channel are squeezed; the country code loses a sub-division
    suffix and 'other'; bank details as :func:`normalize_bank_details`.  Case
    never changes, absent stays null, an optional that cleans to "" stays "".
    email, phone number, birth date, version and system id are untouched.
    """
    changes = {name: clean(F.col(name)) for name in CLEANED}
    changes.update({name: squeeze(F.col(name)) for name in SQUEEZED})
    changes["country_code"] = clean_country_code(F.col("country_code"))
    return normalize_bank_details(df.withColumns(changes))


def redact_identifiers(df: DataFrame, cols: list[str], count_col: str | None = "nino_tokens") -> DataFrame:
    """Mask every NINO-shaped token in ``cols``; optionally count the tokens masked across them."""
    out = df
    if count_col:
        total = F.lit(0)
        for name in cols:
            total = total + count_ninos(F.col(name))
        out = out.withColumn(count_col, total.cast("int"))
    return out.withColumns({name: mask_ninos(F.col(name)) for name in cols})


def flatten_query_params(df: DataFrame, params_col: str = "params") -> DataFrame:
    """One row per (request, parameter name, value position); an empty value list gives no row."""
    by_param = df.select("*", F.explode(params_col).alias("_param"))
    by_value = by_param.select(
        "*", F.posexplode(F.col("_param")["values"]).alias("position", "value")
    )
    return by_value.withColumn("name", F.col("_param")["name"]).drop("_param", params_col)
