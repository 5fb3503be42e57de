"""Comparison helpers: Spark results against DuckDB reference SQL, and value normalisation."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v.as_tuple().exponent < 0 else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def norm_rows(rows, digits: int = 9):
    return [tuple(norm(v, digits) for v in r) for r in rows]


def duckdb_rows(folder: str, sql: str, extra_views: dict | None = None):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (extra_views or {}).items():
        con.register(name, frame)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _row_key(r):
    return tuple((x is None, str(x)) for x in r)


def assert_matches_sql(df, folder: str, sql: str, ordered: bool = False, digits: int = 9):
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = norm_rows([tuple(r) for r in df.collect()], digits)
    want = norm_rows(expected, digits)
    if not ordered:
        got, want = sorted(got, key=_row_key), sorted(want, key=_row_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
