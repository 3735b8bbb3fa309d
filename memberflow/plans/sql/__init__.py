"""Independent SQL statements (DuckDB dialect) stating what some jobs return, used to test them."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    """The SQL statement for one job, by job name."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
