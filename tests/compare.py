"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0 or math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalize(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return x == y or math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same(spark_df, con, sql: str, rel: float = 1e-9):
    """Same rows; floats agree within ``rel`` (rows are paired after sorting on 6 digits)."""
    cols = spark_df.columns
    a = normalize(spark_rows(spark_df), 6)
    b = normalize(duck_rows(con, sql, cols), 6)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    fa = normalize(spark_rows(spark_df), 17)
    fb = normalize(duck_rows(con, sql, cols), 17)
    ka = sorted(range(len(fa)), key=lambda i: tuple((v is None, str(v)) for v in a[i]))
    kb = sorted(range(len(fb)), key=lambda i: tuple((v is None, str(v)) for v in b[i]))
    for i, j in zip(ka, kb):
        assert _close(fa[i], fb[j], rel), f"first difference:\n spark {fa[i]}\n sql   {fb[j]}"
