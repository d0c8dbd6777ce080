"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from heatgrid import tables as T

PROJECT_TABLES = [T.TELEMETRY, T.PAYLOADS, T.WEATHER, T.WEATHER_RESPONSES, T.DEVICES, T.USERS,
                  T.FORECASTS, T.PREDICTIONS, T.OUTBOX, T.NOTIFICATION_LOG, T.PUSH_LOG]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{T.table_path(data_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def _close(x, y, abs_tol: float = 1e-6) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=abs_tol)
    return x == y


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str, abs_tol: float = 1e-6):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalized(s_rows), normalized(d_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y) and all(_close(p, q, abs_tol) for p, q in zip(x, y)), \
            f"row {i} differs:\n spark  {x}\n duckdb {y}"


def assert_frames_close(a, b, abs_tol: float = 1e-9):
    """Two Spark results hold the same rows, doubles equal within tolerance."""
    assert a.columns == b.columns, f"columns differ: {a.columns} vs {b.columns}"
    x, y = normalized(spark_rows(a)[1]), normalized(spark_rows(b)[1])
    assert len(x) == len(y), f"row counts differ: {len(x)} vs {len(y)}"
    for i, (p, q) in enumerate(zip(x, y)):
        assert all(_close(u, v, abs_tol) for u, v in zip(p, q)), f"row {i} differs:\n {p}\n {q}"
