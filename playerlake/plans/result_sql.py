"""Independent SQL statements of what some jobs return.

Each ``sql/<job>.sql`` file states a job's result over the source tables
registered as views under their own names (DuckDB dialect). Tests run the
job and the statement on the same small tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_result_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
