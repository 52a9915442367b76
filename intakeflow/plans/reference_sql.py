"""Reference SQL for some reports, stated for DuckDB over the raw tables (views named after the tables).

The test suite runs each statement and compares it with the Spark job of the
same name.
"""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Statement text per report name."""
    return {path.stem: path.read_text() for path in sorted(_FOLDER.glob("*.sql"))}
