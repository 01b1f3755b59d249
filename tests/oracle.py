"""Compare a Spark result with an independent DuckDB query over the same tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

TABLES = (
    "play_sessions", "gazetteer", "boundaries", "subdivision_codes", "holiday_calendar",
    "providers", "provider_listings", "provider_pages", "lookup_replies",
)


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def odd_dir() -> str:
    """The small table set with nulls, repeated rows and repeated keys."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "odd")


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits=None):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v if digits is None else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, repr(_norm(x, 3))) for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def compare(df, sql: str, tables_dir: str):
    """Return a list of differences (empty when the multisets of rows agree)."""
    cols, expected = duckdb_rows(sql, tables_dir)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark {df.columns} vs sql {cols}")
        return problems
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    if len(got) != len(want):
        problems.append(f"row count spark {len(got)} vs sql {len(want)}")
    if len(got) == len(want) and all(_close(g, w) for g, w in zip(got, want)):
        return problems
    if got != want:
        gs, ws = set(got), set(want)
        only_g = [r for r in got if r not in ws][:3]
        only_w = [r for r in want if r not in gs][:3]
        problems.append(f"rows differ; only in spark {only_g}; only in sql {only_w}")
    return problems
