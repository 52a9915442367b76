"""Decoding of reply bodies from the provider and the agency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.functions.json import json_type, parse_json_exact

UNREADABLE = "Could not read http response as JSON"
NO_JSON = "No JSON found in body of http response"
WRONG_SHAPE = "Could not parse http response JSON"


def decode_responses(df: DataFrame, body_col: str = "body", fields: dict[str, str] | None = None, path: str | None = None) -> DataFrame:
    """Extract string members of a reply body, optionally under one top-level key ``path``.

    ``fields`` maps output columns to member names (default: account_number
    from accountNumber).  ``decode_error`` is "Could not read http response as
    JSON" for a null, empty or invalid body, "No JSON found in body of http
    response" when the body (or ``path``) is JSON null or absent, and "Could
    not parse http response JSON" when the value is not an object whose
    members are strings.  Members are null whenever there is an error.
    """
    fields = fields or {"account_number": "accountNumber"}
    staged = df.withColumn("_reply", parse_json_exact(F.col(body_col)))
    target = F.col("_reply") if path is None else F.try_variant_get(F.col("_reply"), f"$.{path}", "variant")
    staged = staged.withColumn("_target", target).withColumn("_target_type", json_type(F.col("_target")))
    staged = staged.withColumns(
        {f"_type_{name}": json_type(F.try_variant_get(F.col("_target"), f"$.{member}", "variant")) for name, member in fields.items()}
    )
    all_strings = F.lit(True)
    for name in fields:
        all_strings = all_strings & F.coalesce(F.col(f"_type_{name}") == "string", F.lit(False))
    kind = F.col("_target_type")
    error = (
        F.when(F.col("_reply").isNull(), F.lit(UNREADABLE))
        .when(kind.isNull() | (kind == "void"), F.lit(NO_JSON))
        .when((kind != "object") | ~all_strings, F.lit(WRONG_SHAPE))
    )
    out = staged.withColumn("decode_error", error)
    out = out.withColumns(
        {
            name: F.when(F.col("decode_error").isNull(), F.try_variant_get(F.col("_target"), f"$.{member}", "string"))
            for name, member in fields.items()
        }
    )
    return out.drop("_reply", "_target", "_target_type", *[f"_type_{name}" for name in fields])
