"""Compare a Spark result with DuckDB running reference SQL over the same
parquet tables (registered as views under their table names)."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["access_lines", "conn_lines", "user_ratings", "titles", "accounts", "value_lines"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str) -> int:
    """Same columns and the same multiset of rows; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if s != d:
        only_s = list((s - d).items())[:5]
        only_d = list((d - s).items())[:5]
        raise AssertionError(f"rows differ: spark-only {only_s} duckdb-only {only_d}")
    return len(s_rows)
