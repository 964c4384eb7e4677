"""Helpers to compare a query's result with reference SQL run in DuckDB.

Used by the test suite; kept in the library so any project built on it can
check its own queries the same way.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

from pyspark.sql import DataFrame

TABLES = ("time_entries", "project_tasks", "associates", "staffing_requests", "bookings")


def _norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_rows(tables_dir: str, sql: str, tables=TABLES):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df: DataFrame, tables_dir: str, sql: str, places: int = 6) -> str | None:
    """None if ``df`` equals the SQL's result as a bag of rows, else a description."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got = [tuple(r) for r in df.collect()]
    if list(df.columns) != cols:
        return f"columns differ: {df.columns} vs {cols}"
    a, b = normalise(got, places), normalise(expected, places)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:5]
    only_b = [r for r in b if r not in sa][:5]
    return f"{len(a)} vs {len(b)} rows; only in query: {only_a}; only in SQL: {only_b}"
