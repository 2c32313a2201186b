"""Independent SQL statements of what some jobs return, for checking them.

Each ``sql/<job>.sql`` file states one job's result in DuckDB SQL over the
service's tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_statements() -> dict[str, str]:
    """``{job name: SQL text}`` for every job that has one."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
