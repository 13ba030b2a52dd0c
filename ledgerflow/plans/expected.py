"""Expected-result SQL: a plain, single-machine statement of what a job returns.

Each ``sql/<name>.sql`` file is DuckDB SQL over the topic tables registered
as views under their table names.  It states the result with whole-table
windows and an as-of join, without the chunking the Spark plans use to stay
parallel, so comparing the two checks the plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
