"""Comparison helpers shared by the tests."""

import datetime as dt
import decimal
import math

import duckdb

from tables import TABLES, folder


def duck(sf: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder(sf)}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, dt.datetime):
        return (2, v.date().isoformat())
    if isinstance(v, dt.date):
        return (2, v.isoformat())
    if isinstance(v, decimal.Decimal):
        return (4, float(v))
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return (3, "nan")
        return (4, float(v))
    return (5, str(v))


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, duck_rows, rel=1e-9, abs_=1e-9):
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows])
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows])
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if x[0] == 4 and y[0] == 4:
                assert math.isclose(x[1], y[1], rel_tol=rel, abs_tol=abs_), f"{ra} != {rb}"
            else:
                assert x == y, f"{ra} != {rb}"


def shuffles(df) -> int:
    """How often Spark plans to shuffle rows by a key."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
