"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = (
    "onegram_lines",
    "twogram_lines",
    "stop_lists",
    "judged_pairs",
    "volumes",
    "book_pages",
)


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` with each table registered as a view under its own name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else (str(v) if not isinstance(v, (int, bool)) else v)) for v in row)


def same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> str | None:
    """None when both hold the same rows (floats within ``tol``), else a description."""
    cols = list(expected.columns)
    if list(actual.columns) != cols:
        return f"columns differ: {list(actual.columns)} != {cols}"
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} != {len(expected)}"
    a = sorted(_rows(actual, cols), key=_sort_key)
    e = sorted(_rows(expected, cols), key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(cols, ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                    return f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{re_}"
            elif x != y and not (isinstance(x, (int, float)) and isinstance(y, (int, float)) and x == y):
                return f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{re_}"
    return None
