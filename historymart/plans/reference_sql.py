"""Reference SQL for the lending queries, one ``.sql`` file per result in ``plans/sql``.

Each file states a query's result in plain SQL (DuckDB dialect) over the source tables
registered as views under their names; the test suite compares the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
