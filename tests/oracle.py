"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def spark_rows(df):
    return [tuple(_norm(r[c]) for c in df.columns) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in row) for row in rel.fetchall()]


def assert_same(df, con, sql, ordered: bool = False):
    got = spark_rows(df)
    cols, want = duck_rows(con, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i} differs:\n spark {g}\n sql   {w}"
