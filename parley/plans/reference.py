"""Reference SQL for the jobs, kept as ``sql/<job>.sql`` beside the job code.

Each statement computes a job's result from the input tables (registered as
views under their table names) with the job's default parameters. It is
written for DuckDB and serves as an independent statement of what the job
returns.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
