"""Contract checks of JSON application records and birth-date checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.functions import sql
from intakeflow.functions.json import json_type, json_type_sql, parse_json_exact, path_column
from intakeflow.functions.regex import ecma_to_java
from intakeflow.operators.ingest import with_json_paths
from intakeflow.schemas import APPLICATION_CONTRACT

CONTRACT_PREFIX = "The following fields were either invalid or missing: ["
CONTRACT_SUFFIX = "]"


def string_rule_items(text: str, rule: dict, path: str) -> list[str]:
    """SQL texts, one for each length or pattern rule: ``path:keyword`` if the text column breaks it, else null.

    Lengths count code points; a null text breaks nothing.
    """
    items = []
    if "minLength" in rule:
        items.append(f"CASE WHEN char_length({text}) < {int(rule['minLength'])} THEN {sql.lit(path + ':minLength')} END")
    if "maxLength" in rule:
        items.append(f"CASE WHEN char_length({text}) > {int(rule['maxLength'])} THEN {sql.lit(path + ':maxLength')} END")
    if "pattern" in rule:
        pattern = sql.raw(ecma_to_java(rule["pattern"]))
        items.append(f"CASE WHEN NOT ({text} rlike {pattern}) THEN {sql.lit(path + ':pattern')} END")
    return items


def string_rule_sql(text: str, rule: dict, path: str) -> str:
    """SQL text: array of the items of :func:`string_rule_items` that are broken."""
    items = string_rule_items(text, rule, path)
    if not items:
        return sql.array_of([], "string")
    return f"array_compact(array({', '.join(items)}))"


def _path(prefix: str, name: str) -> str:
    return f"{prefix}.{name}" if prefix else name


def contract_paths(contract: dict, prefix: str = "") -> list[str]:
    """Dotted paths of every property the contract describes, objects before their members."""
    out = []
    for key, sub in contract.get("properties", {}).items():
        path = _path(prefix, key)
        out.append(path)
        if sub.get("type") == "object":
            out.extend(contract_paths(sub, path))
    return out


def _type_of(path: str) -> str:
    return sql.ident(path_column("_t_", path)) if path else "_t_root"


def _value_items(rule: dict, path: str) -> str:
    wanted = "object" if rule.get("type") == "object" else "string"
    if wanted == "object":
        inner = _object_items(rule, path)
    else:
        inner = string_rule_sql(sql.ident(path_column("_s_", path)), rule, path)
    type_item = sql.array_of([sql.lit(f"{path or '$'}:type")], "string")
    return f"CASE WHEN {_type_of(path)} = '{wanted}' THEN {inner} ELSE {type_item} END"


def _object_items(rule: dict, prefix: str) -> str:
    properties = rule.get("properties", {})
    parts = []
    missing = [
        f"CASE WHEN {_type_of(_path(prefix, key))} IS NULL THEN {sql.lit(_path(prefix, key) + ':required')} END"
        for key in rule.get("required", [])
    ]
    if missing:
        parts.append(f"array_compact(array({', '.join(missing)}))")
    if rule.get("additionalProperties") is False:
        target = sql.lit(f"$.{prefix}" if prefix else "$")
        keys = f"map_keys(try_variant_get(_doc, {target}, 'map<string,variant>'))"
        known = ", ".join(sql.lit(k) for k in properties) or "CAST(NULL AS string)"
        key_prefix = sql.lit(f"{prefix}." if prefix else "")
        parts.append(f"transform(array_except({keys}, array({known})), k -> concat({key_prefix}, k, ':additionalProperties'))")
    for key, sub in properties.items():
        path = _path(prefix, key)
        parts.append(f"CASE WHEN {_type_of(path)} IS NOT NULL THEN {_value_items(sub, path)} ELSE CAST(array() AS array<string>) END")
    return sql.concat_arrays(parts, "string")


def with_contract_violations(df: DataFrame, doc_col: str, contract: dict = APPLICATION_CONTRACT) -> DataFrame:
    """Add ``violation_items``: sorted, distinct ``path:keyword`` items for every rule the document breaks.

    A value of the wrong type (JSON null included) gives only its type item,
    ``$`` naming the root; required and additionalProperties items name the
    missing or extra key.  Patterns are ECMA-262, unanchored unless written
    with ^ and $; lengths count code points.
    """
    staged = df.withColumn("_doc", F.col(doc_col)) if doc_col != "_doc" else df
    staged = staged.withColumn("_t_root", F.expr(json_type_sql("_doc")))
    staged = with_json_paths(staged, "_doc", contract_paths(contract))
    items = F.expr(f"array_sort(array_distinct({_value_items(contract, '')}))")
    helpers = [c for c in staged.columns if c.startswith(("_t_", "_s_"))]
    return staged.withColumn("violation_items", items).drop(*helpers)


def validate_contract(df: DataFrame, json_col: str = "body", contract: dict = APPLICATION_CONTRACT) -> DataFrame:
    """Check the JSON text in ``json_col`` against ``contract``.

    Keeps rows whose text is valid JSON and adds ``violations`` (items joined
    with commas, "" when valid), ``violation_items`` (the array) and ``valid``.
    """
    parsed = df.withColumn("_doc", parse_json_exact(F.col(json_col))).filter(F.col("_doc").isNotNull())
    checked = with_contract_violations(parsed, "_doc", contract)
    return checked.withColumns(
        {"violations": F.array_join("violation_items", ","), "valid": F.size("violation_items") == 0}
    ).drop("_doc")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def strict_date(text: Column) -> Column:
    """A ``yyyyMMdd`` text that is exactly eight ASCII digits and a real calendar date, else null."""
    parsed = F.try_to_date(text, "yyyyMMdd")
    return F.when(text.rlike(r"^[0-9]{8}\z") & (F.year(parsed) >= 1), parsed)


def check_birth_dates(df: DataFrame, json_col: str = "body", as_of: Column | None = None) -> DataFrame:
    """Flag the birth date of each JSON object body; ``as_of`` defaults to the UTC date of ``received_at``.

    ``dob_check`` is the first failure of missing, not_string, unparseable,
    future and before_1800, else null.  The value is not cleaned first.  Rows
    whose body is not a JSON object are dropped.
    """
    parsed = df.withColumn("_doc", parse_json_exact(F.col(json_col))).filter(json_type(F.col("_doc")) == "object")
    staged = parsed.withColumn("_dob", F.try_variant_get(F.col("_doc"), "$.dateOfBirth", "variant"))
    staged = staged.withColumn("_dob_type", json_type(F.col("_dob")))
    staged = staged.withColumn(
        "_dob_text", F.when(F.col("_dob_type") == "string", F.try_variant_get(F.col("_dob"), "$", "string"))
    )
    staged = staged.withColumn("_dob_date", strict_date(F.col("_dob_text")))
    kind = F.col("_dob_type")
    date = F.col("_dob_date")
    today = as_of if as_of is not None else utc_date(F.col("received_at"))
    check = (
        F.when(kind.isNull(), F.lit("missing"))
        .when(kind != "string", F.lit("not_string"))
        .when(date.isNull(), F.lit("unparseable"))
        .when(date > today, F.lit("future"))
        .when(F.year(date) < 1800, F.lit("before_1800"))
    )
    return staged.withColumn("dob_check", check).drop("_doc", "_dob", "_dob_type", "_dob_text", "_dob_date")
