"""Decode raw JSON request bodies into typed application rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.functions import sql
from intakeflow.functions.json import json_type_sql, parse_json_exact, path_column
from intakeflow.schemas import APPLICATION_COLUMNS, NESTED_FIELDS, ROOT_FIELDS, Field

NO_JSON = "No JSON found in request"
NO_JSON_DETAIL = "JSON body required"
BAD_SHAPE = "Could not parse JSON in request"

FAILURE_TYPE = "struct<path:string,kind:string>"


def decode_date_sql(text: str) -> str:
    """SQL text turning a ``yyyyMMdd`` column into a DATE.

    Eight digits, year from 0001, month 01-12, day 01-31; a day past the end of
    its month is clamped to the month's last day (19850230 gives 1985-02-28).
    Anything else gives null.
    """
    y, m, d = (f"int(substr({text}, {pos}, {size}))" for pos, size in ((1, 4), (5, 2), (7, 2)))
    valid = f"({text} rlike r'^[0-9]{{8}}\\z' AND {y} >= 1 AND {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND 31)"
    first = f"make_date(if({valid}, {y}, 2000), if({valid}, {m}, 1), 1)"
    return f"CASE WHEN {valid} THEN date_add({first}, least({d}, day(last_day({first}))) - 1) END"


def application_paths() -> list[tuple[str, Field]]:
    """Every application field as (dotted path, spec), objects before their members."""
    out = []
    for spec in ROOT_FIELDS:
        out.append((spec.json_name, spec))
        if spec.kind == "object":
            out.extend((f"{spec.json_name}.{inner.json_name}", inner) for inner in NESTED_FIELDS[spec.json_name])
    return out


def _application_texts_schema() -> str:
    """An application with every leaf as text."""

    def members(fields: list[Field]) -> str:
        return ", ".join(
            f"{sql.ident(f.json_name)}: " + (f"STRUCT<{members(NESTED_FIELDS[f.json_name])}>" if f.kind == "object" else "STRING") for f in fields
        )

    return f"STRUCT<{members(ROOT_FIELDS)}>"


def with_json_types(df: DataFrame, doc_col: str, paths: list[str]) -> DataFrame:
    """Add the JSON type (``_t_<path>``) of each path of a parsed document, a word of :func:`intakeflow.functions.json.json_type`."""
    doc = sql.ident(doc_col)
    return df.withColumns(
        {
            path_column("_t_", p): F.expr(json_type_sql(f"try_variant_get({doc}, {sql.lit('$.' + p)}, 'variant')"))
            for p in paths
        }
    )


def with_json_paths(df: DataFrame, doc_col: str, paths: list[str]) -> DataFrame:
    """Add the JSON type (``_t_<path>``) and string value (``_s_<path>``) of each path of a parsed document.

    The two projections are kept apart so each path is looked up once per row.
    """
    doc = sql.ident(doc_col)
    return with_json_types(df, doc_col, paths).withColumns(
        {
            path_column("_s_", p): F.expr(
                f"CASE WHEN {sql.ident(path_column('_t_', p))} = 'string' "
                f"THEN try_variant_get({doc}, {sql.lit('$.' + p)}, 'string') END"
            )
            for p in paths
        }
    )


def _failure(path: str, kind: str) -> str:
    return f"array(named_struct('path', {sql.lit(path)}, 'kind', {sql.lit(kind)}))"


def _type_of(path: str) -> str:
    return sql.ident(path_column("_t_", path))


def _absent(path: str) -> str:
    t = _type_of(path)
    return f"({t} IS NULL OR {t} = 'void')"


def _leaf_failures(path: str, spec: Field) -> str:
    t = _type_of(path)
    branches = []
    if spec.required:
        branches.append((_absent(path), _failure(path, "missing")))
    branches.append((f"(NOT {_absent(path)} AND {t} <> 'string')", _failure(path, "type")))
    if spec.kind == "date":
        text = sql.ident(path_column("_s_", path))
        branches.append((f"({t} = 'string' AND ({decode_date_sql(text)}) IS NULL)", _failure(path, "date")))
    return sql.case(branches, sql.array_of([], FAILURE_TYPE))


def _object_failures(path: str, spec: Field) -> str:
    t = _type_of(path)
    inner = [_leaf_failures(f"{path}.{f.json_name}", f) for f in NESTED_FIELDS[spec.json_name]]
    branches = []
    if spec.required:
        branches.append((_absent(path), _failure(path, "missing")))
    branches.append((f"(NOT {_absent(path)} AND {t} <> 'object')", _failure(path, "type")))
    branches.append((f"{t} = 'object'", sql.concat_arrays(inner, FAILURE_TYPE)))
    return sql.case(branches, sql.array_of([], FAILURE_TYPE))


def decode_failures_sql(doc_col: str, root_type_col: str) -> str:
    """SQL text of the decode failures of a parsed body, given the ``_t_``/``_s_`` path columns."""
    parts = [
        _object_failures(path, spec) if spec.kind == "object" else _leaf_failures(path, spec)
        for path, spec in application_paths()
        if "." not in path
    ]
    return sql.case(
        [
            (f"{sql.ident(doc_col)} IS NULL", "NULL"),
            (f"{sql.ident(root_type_col)} = 'object'", sql.concat_arrays(parts, FAILURE_TYPE)),
        ],
        _failure("$", "type"),
    )


def ingest_applications(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Decode ``body_col`` into application columns, keeping the input columns.

    Adds ``error`` ("No JSON found in request" when the body is null or not one
    complete JSON text, "Could not parse JSON in request" when it has the wrong
    shape, else null), ``error_detail``, ``decode_failures`` (every failing
    path in field order as (path, kind): ``missing`` for a required field that
    is absent or null, ``type`` for a wrong JSON type, ``date`` for a birth date
    that is not yyyyMMdd; ``$`` when the body is not an object; members of a
    missing or mistyped object are not reported), and one raw, uncleaned column
    per application field in snake_case, all null when ``error`` is set.
    Unknown keys are ignored and JSON null in an optional field means absent.
    """
    kept = [c for c in df.columns if c not in APPLICATION_COLUMNS and c not in ("error", "error_detail", "decode_failures")]
    paths = application_paths()
    parsed = df.withColumn("_doc", parse_json_exact(F.col(body_col)))
    parsed = parsed.withColumn("_t_root", F.expr(json_type_sql("_doc")))
    # All texts are read in one pass over the body; one lookup each costs several times as much.
    typed = with_json_types(parsed, "_doc", [p for p, _ in paths]).withColumn("_texts", F.from_json(F.col(body_col), _application_texts_schema()))
    extracted = typed.withColumns(
        {
            path_column("_s_", p): F.when(F.col(path_column("_t_", p)) == "string", F.col(f"_texts.{p}"))
            for p, spec in paths
            if spec.kind != "object"
        }
    )
    staged = extracted.withColumn("decode_failures", F.expr(decode_failures_sql("_doc", "_t_root")))
    error = F.expr(
        f"CASE WHEN _doc IS NULL THEN {sql.lit(NO_JSON)} WHEN size(decode_failures) > 0 THEN {sql.lit(BAD_SHAPE)} END"
    )
    detail = F.expr(
        f"CASE WHEN _doc IS NULL THEN {sql.lit(NO_JSON_DETAIL)} WHEN size(decode_failures) > 0 THEN "
        "array_join(transform(decode_failures, x -> concat(x.path, ': [', x.kind, ']')), '; ') END"
    )
    ok = "(_doc IS NOT NULL AND size(decode_failures) = 0)"
    columns = []
    for path, spec in paths:
        if spec.kind == "object":
            continue
        text = sql.ident(path_column("_s_", path))
        value = decode_date_sql(text) if spec.kind == "date" else text
        columns.append((spec.column, F.expr(f"CASE WHEN {ok} THEN {value} END")))
    by_name = dict(columns)
    return staged.select(
        *kept,
        error.alias("error"),
        detail.alias("error_detail"),
        "decode_failures",
        *[by_name[name].alias(name) for name in APPLICATION_COLUMNS],
    )
