"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("quake_events", "feed_lines", "report_parts", "job_requests", "events")


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per sample table, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float) and math.isnan(v):
            key.append((1, ""))
        elif isinstance(v, float):
            key.append((2, f"{round(v, 6):+.6e}"))
        else:
            key.append((2, repr(v)))
    return key


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-9) -> None:
    """Rows equal as multisets; doubles within ``rel`` relative tolerance."""
    got = sorted((tuple(_normal(v) for v in r) for r in actual), key=_sort_key)
    want = sorted((tuple(_normal(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), f"row {g} vs {w}"
        assert all(_same(x, y, rel) for x, y in zip(g, w)), f"row {g} != expected {w}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
