"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np

TABLES = ["flight_records", "ontime_lines", "flight_updates", "departures", "carriers", "airports"]


def duck(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), round(x, 6) if isinstance(x, float) else x)
                 for x in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_rows, spark_cols, duck_rows, duck_cols, rel=1e-9, abs_=1e-9):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    s = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} duckdb {len(d)}"
    for i, (a, b) in enumerate(zip(s, d)):
        assert _close(a, b, rel, abs_), f"row {i} differs:\n spark  {a}\n duckdb {b}"
