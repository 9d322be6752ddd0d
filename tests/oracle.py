"""Compare a Spark result with DuckDB SQL, or with rows built in Python, as multisets."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("video_stats", "landing_lines", "category_docs", "operations", "int_readings")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple((k, _norm_value(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm_value(x) for x in seq)
    if hasattr(v, "asDict"):
        return tuple((k, _norm_value(x)) for k, x in v.asDict().items())
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm_value(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    rel = con.sql(sql)
    cols = rel.columns
    records = [dict(zip(cols, r)) for r in rel.fetchall()]
    return cols, rows_of(records, cols)


def assert_same(df, root: str, sql: str) -> None:
    """The Spark DataFrame and the DuckDB query hold the same rows and column names."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(root, sql)
    assert s_cols == list(d_cols), (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert a == b, (a, b)
