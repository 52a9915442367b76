"""Small builders of Spark SQL expression text.

The contract and decoding rules expand to hundreds of expressions per row.
Writing them as SQL text and handing each column to Spark in one call keeps
plan construction fast; the resulting plans are the same as with the Column API.
"""

from __future__ import annotations


def lit(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def raw(pattern: str) -> str:
    """A raw SQL string literal for a regular expression (backslashes kept as written)."""
    if "'" in pattern:
        return lit(pattern)
    return "r'" + pattern + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def case(branches: list[tuple[str, str]], default: str | None = None) -> str:
    if not branches:
        return default if default is not None else "NULL"
    body = " ".join(f"WHEN {cond} THEN {value}" for cond, value in branches)
    tail = f" ELSE {default}" if default is not None else ""
    return f"CASE {body}{tail} END"


def array_of(items: list[str], element_type: str) -> str:
    if not items:
        return f"CAST(array() AS array<{element_type}>)"
    return f"array({', '.join(items)})"


def concat_arrays(parts: list[str], element_type: str) -> str:
    if not parts:
        return array_of([], element_type)
    if len(parts) == 1:
        return parts[0]
    return f"concat({', '.join(parts)})"
