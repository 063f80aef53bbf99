"""Helpers that compare a Spark result with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("vol_quotes", "quote_files", "landing_files", "curves", "run_requests")


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, under the root named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else repr(type(v)), v if v is not None else 0) for v in row)


def normalise(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff(spark_df, con, sql: str, rel: float = 1e-9) -> str | None:
    """None when the Spark result and the SQL agree (names and rows); else a short report."""
    rel_ = con.sql(sql)
    names = [d[0] for d in rel_.description]
    if names != spark_df.columns:
        return f"columns differ: spark {spark_df.columns} sql {names}"
    return row_diff(spark_rows(spark_df), rel_.fetchall(), rel)


def row_diff(got, want, rel: float = 1e-9) -> str | None:
    """None when both hold the same rows in any order; else a short report.

    Rows are sorted on values rounded to 6 decimals, then compared pairwise with
    a relative tolerance, so summation order never shows up as a difference.
    """
    a = sorted((tuple(_norm(v, 12) for v in r) for r in got), key=lambda r: _key(tuple(_norm(v, 6) for v in r)))
    b = sorted((tuple(_norm(v, 12) for v in r) for r in want), key=lambda r: _key(tuple(_norm(v, 6) for v in r)))
    if len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)):
        return None
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)][:3]
    return f"rows found={len(a)} wanted={len(b)}; first differences (found, wanted): {bad}"
