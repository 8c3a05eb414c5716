"""Compare a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TABLE_NAMES = [
    "grid_forecasts", "regional_forecasts", "storage_weekly", "consensus_weekly",
    "futures_settles", "supply_demand_weekly", "estimate_log", "landed_responses",
    "decoded_fields", "demand_centres", "weather_regions", "exchange_holidays",
]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same(df, sql: str, data_dir: str, tol: float = 1e-6, max_report: int = 5) -> int:
    """Assert the Spark frame and the SQL give the same multiset of rows."""
    cols, expected = duck_rows(sql, data_dir)
    got_rows = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    exp_rows = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got_rows) == len(exp_rows), f"row count {len(got_rows)} != {len(exp_rows)}"

    def key(r):
        return tuple((x is None, str(x) if not isinstance(x, float) else round(x, 3)) for x in r)

    got_rows.sort(key=key)
    exp_rows.sort(key=key)
    bad = []
    for g, e in zip(got_rows, exp_rows):
        if not all(_close(a, b, tol) for a, b in zip(g, e)):
            bad.append((g, e))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]}"
    return len(got_rows)
