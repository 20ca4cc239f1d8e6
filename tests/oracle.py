"""Compare a Spark DataFrame with a DuckDB statement as multisets of rows."""

import math
import os
from collections import Counter

import duckdb

from .conftest import TABLES


def duck(base):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def spark_rows(df, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def duck_rows(con, sql, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.sql(sql).fetchall())


def assert_same(df, con, sql, digits=6):
    got, want = spark_rows(df, digits), duck_rows(con, sql, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: spark has {sum(got.values())} rows, duckdb "
                             f"{sum(want.values())}; only in spark {extra}; only in duckdb "
                             f"{missing}")
