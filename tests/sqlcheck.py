"""Compare a Spark DataFrame with the result of an independent SQL engine (DuckDB)."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["room_nights", "room_night_changes", "exchange_rates", "room_types", "market_budget", "alos_documents", "cancellations", "room_closures"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "is_integer") and not isinstance(v, (int, float)):
        return float(v)  # Decimal
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (v if not isinstance(v, float) else round(v, 4))) for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def assert_same_rows(got, want, rel=1e-9, abs_=1e-6, label=""):
    assert len(got) == len(want), f"{label}: {len(got)} rows vs {len(want)} expected"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b), f"{label}: width {len(a)} vs {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y, rel, abs_), f"{label}: row {i} col {j}: {x!r} != {y!r}\n got {a}\nwant {b}"


def assert_matches_sql(df, sql, data_dir, label="", **tol):
    con = duck(data_dir)
    want = rows_of_sql(con, sql)
    got = rows_of_spark(df)
    assert_same_rows(got, want, label=label, **tol)
    return got
