"""DuckDB SQL that states what some jobs return, one ``sql/<job>.sql`` file
per job, over the input tables registered as views under their names. The
test suite runs each next to its Spark job and compares the results."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
