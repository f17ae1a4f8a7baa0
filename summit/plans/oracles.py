"""SQL statements of what the queries compute, for checking them with another engine.

Each ``sql/<name>.sql`` file states one query's result in plain SQL over
tables named ``name_counts``, ``name_counts_extract``, ``reported_top_names``
and ``export_lines``. They are test oracles (run with DuckDB in the test
suite), not used by the queries themselves.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def read_sql(name: str) -> str:
    """The statement in ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
