"""Reference SQL (DuckDB dialect) that states what each report returns.

``sql/prepared_tables.sql`` defines the prepared base tables and marts as
common table expressions over the raw tables; each ``sql/<report>.sql`` adds
the final SELECT of one report. Tests run both and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).with_name("sql")
PREFIX_FILE = "prepared_tables.sql"


def report_names() -> list[str]:
    return sorted(p.stem for p in _SQL.glob("*.sql") if p.name != PREFIX_FILE)


def reference_sql() -> dict[str, str]:
    """Full statements keyed by report name."""
    prefix = (_SQL / PREFIX_FILE).read_text()
    return {name: prefix + "\n" + (_SQL / f"{name}.sql").read_text() for name in report_names()}
