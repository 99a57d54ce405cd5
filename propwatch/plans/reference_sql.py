"""Reference SQL (DuckDB dialect) stating what some jobs return, kept beside the jobs as
one ``sql/<job>.sql`` file each, over the tables registered as views under their names.
Tests compare each job with its file."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
