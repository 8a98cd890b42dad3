"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("quake_catalog", "usgs_feed", "geofon_pages", "emsc_pages", "emsc_listing",
          "geofon_listing", "messy_reports", "landed_rows")


def duck_rows(sql: str, data_dir: str, time_zone: str = "UTC") -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc) if v.tzinfo else v).replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):+024.6f}"))
        elif isinstance(v, (int, bool)):
            out.append((1, f"{int(v):+024d}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    return a == b


def compare(spark_df, sql: str, data_dir: str, tol: float = 1e-9, ordered: bool = False) -> str | None:
    """None when the rows match as multisets (and in order when ``ordered``),
    otherwise a description of the first difference."""
    got_cols = spark_df.columns
    want_cols, want = duck_rows(sql, data_dir)
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        return f"columns differ: {got_cols} vs {want_cols}"
    return compare_rows(spark_df.collect(), want, tol, ordered)


def compare_rows(got, want, tol: float = 1e-9, ordered: bool = False) -> str | None:
    """Like ``compare``, for rows at hand."""
    got = [tuple(_norm(v) for v in r) for r in got]
    want = [tuple(_norm(v) for v in r) for r in want]
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        if not all(_close(a, b, tol) for a, b in zip(g, w)):
            return f"row {i} differs: {g} vs {w}"
    return None
