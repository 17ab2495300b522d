"""Row-multiset comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "api_endpoints",
    "tickers",
    "health_responses",
    "chart_responses",
    "landed_payloads",
    "formatted_files",
    "warehouse_rows",
    "events",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    # Collected timestamps are naive datetimes in the process's local time;
    # turn them into UTC instants so that they compare with DuckDB's.
    out = []
    for r in df.collect():
        out.append(tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) and v.tzinfo is None else v for v in r))
    return df.columns, out


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    """The same columns and rows; floats up to rounding, as both engines add in their own order."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    left, right = ([tuple(map(_norm, r)) for r in rows] for rows in (s_rows, d_rows))
    floats = {i for r in left + right for i, v in enumerate(r) if isinstance(v, float)}
    # Sorted by what must be equal first, rows that belong together meet.
    order = lambda r: ([repr(v) for i, v in enumerate(r) if i not in floats], [(r[i] is None, r[i] or 0) for i in sorted(floats)])
    wrong = [(a, b) for a, b in zip(sorted(left, key=order), sorted(right, key=order)) if not all(map(_same, a, b))]
    assert not wrong, f"{len(wrong)} of {len(left)} rows differ, Spark's first: {wrong[:5]}"


def _same(a, b) -> bool:
    numbers = isinstance(a, float) and isinstance(b, (int, float))
    return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-12) if numbers else a == b
