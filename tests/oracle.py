"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("inspections", "legacy_inspections", "raw_export_lines", "inspection_feed")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "__int__") and not isinstance(v, str):
        try:
            return int(v)
        except (TypeError, ValueError):
            pass
    return v


def rows_of(records, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records),
                  key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_df, sql: str, data_dir: str, digits: int = 6, ordered: bool = False):
    """Assert the Spark rows equal the SQL rows (as multisets unless ``ordered``);
    floating values agree to a relative 1e-9."""
    got = [tuple(r) for r in spark_df.collect()]
    con = duck(data_dir)
    want = con.execute(sql).fetchall()
    cols = list(spark_df.columns)
    exact_g = [tuple(_norm(v, 15) for v in r) for r in got]
    exact_w = [tuple(_norm(v, 15) for v in r) for r in want]
    if not ordered:
        key = lambda t: tuple((x is None, str(type(x)), str(round(x, digits)) if isinstance(x, float) else str(x))
                              for x in t)
        exact_g, exact_w = sorted(exact_g, key=key), sorted(exact_w, key=key)
    ok = len(exact_g) == len(exact_w) and all(
        len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(exact_g, exact_w))
    if not ok:
        g, w = rows_of(got, digits), rows_of(want, digits)
        extra = [r for r in g if r not in w][:5]
        missing = [r for r in w if r not in g][:5]
        raise AssertionError(
            f"{cols}: spark {len(got)} rows, sql {len(want)} rows\nonly spark: {extra}\nonly sql: {missing}")
    return len(got)
