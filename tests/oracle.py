"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["payments", "merchant_payments", "risk_requests", "request_outcomes", "variable_definitions"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, base_dir: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9):
    got = spark_df.toPandas()
    want = duck(base_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    a, b = rows(got, cols), rows(want, cols)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None and y is None) or (
                    x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
