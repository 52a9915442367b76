"""JSON text as Spark variants: exact parsing and JSON type tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels appended after the text, as the second element of an array, to tell
# one complete JSON text from a value followed by more text (Spark's parser
# stops after the first complete value).  The second is used only for the rare
# text that contains the first.
_SENTINEL = "~end-of-text-5a1f~"
_SENTINEL_2 = "~end-of-text-c93e~"


def _wrapped(text: Column, sentinel: str) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{sentinel}"]')))


def _closes_at_sentinel(wrapped: Column, sentinel: str) -> Column:
    return (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(sentinel)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()


def parse_json_exact(text: Column) -> Column:
    """The JSON value of ``text`` as a VARIANT, or null unless ``text`` is exactly one JSON text.

    Empty, blank, truncated and malformed texts give null, and so does a
    complete value followed by anything but white space.
    """
    first = _wrapped(text, _SENTINEL)
    ok = _closes_at_sentinel(first, _SENTINEL)
    second_ok = F.when(
        F.contains(text, F.lit(_SENTINEL)), _closes_at_sentinel(_wrapped(text, _SENTINEL_2), _SENTINEL_2)
    ).otherwise(F.lit(True))
    return F.when(ok & second_ok, F.try_variant_get(first, "$[0]", "variant"))


def json_type(value: Column) -> Column:
    """JSON type of a VARIANT as a lower-case word; SQL null when the value is absent.

    ``string``, ``object``, ``array``, ``boolean`` and ``void`` (JSON null) are
    the words the jobs test; numbers give ``bigint``, ``decimal`` or ``double``.
    """
    return F.lower(F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0))


def json_type_sql(value_sql: str) -> str:
    """SQL text of :func:`json_type`."""
    return f"lower(regexp_extract(schema_of_variant({value_sql}), '^[A-Z]+', 0))"


def path_column(prefix: str, path: str) -> str:
    """Name of the helper column that holds something about ``path``."""
    return f"{prefix}{path.replace('.', '__')}"


def object_keys(value: Column) -> Column:
    """Keys of a JSON object as an array of strings."""
    return F.map_keys(F.try_variant_get(value, "$", "map<string,variant>"))
