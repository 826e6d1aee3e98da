"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = ["telemetry", "bins", "collections", "driver_events", "trucks", "profiles", "bin_updates", "calendar"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if v is pd.NA:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime.combine(v, dt.time())
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (np.floating,)):
        v = float(v)
    if isinstance(v, (np.integer,)):
        v = int(v)
    if isinstance(v, (np.bool_,)):
        v = bool(v)
    if v is pd.NaT:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    res = con.execute(sql).fetchdf()
    return [tuple(_norm(v) for v in rec) for rec in res[columns].itertuples(index=False, name=None)]


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    return a == b


def assert_same_rows(left, right, key_len: int, tol: float = 1e-9, max_report: int = 5):
    """Rows match one to one by their first ``key_len`` values, floats within ``tol``."""
    lk = {r[:key_len]: r for r in left}
    rk = {r[:key_len]: r for r in right}
    assert len(lk) == len(left), "duplicate keys on the left"
    assert set(lk) == set(rk), f"keys differ: {list(set(lk) ^ set(rk))[:max_report]}"
    bad = [(k, lk[k], rk[k]) for k in lk if not all(_close(a, b, tol) for a, b in zip(lk[k], rk[k]))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]}"
