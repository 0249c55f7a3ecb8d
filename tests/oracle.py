"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

from tabulon.sources.tables import SCHEMAS


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        if name in SCHEMAS:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple(
        (x is None, type(x).__name__, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row
    )


def rows_of(spark_df):
    return sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)


def assert_matches(spark_df, data_dir: str, sql: str, rel_tol: float = 1e-9):
    """Same columns, same rows as a bag; doubles compared with a relative tolerance."""
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = rows_of(spark_df)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)
