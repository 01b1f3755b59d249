"""Independent SQL statements of what the jobs compute, used to test them.

Each ``<job>.sql`` file beside this module is plain SQL over the input
tables registered as views under their own names (it runs on DuckDB).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    return {name: load(name) for name in available()}
