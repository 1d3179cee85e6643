"""Compare a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

HR_TABLES = [
    "employee",
    "review",
    "history",
    "department",
    "education_level",
    "rating_level",
    "satisfaction_level",
    "employee_change",
    "employee_sheet",
    "hire_form",
    "career_event",
    "education_record",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in HR_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, columns=None):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    data = cur.fetchall()
    idx = [names.index(c) for c in (columns or names)]
    return names, [tuple(_norm(r[i]) for i in idx) for r in data]


def assert_same(df, con, sql, columns=None, ordered_by=None):
    names, expected = rows_of_duck(con, sql, columns)
    assert (columns or df.columns) == (columns or names), (df.columns, names)
    got = rows_of_spark(df, columns)
    assert len(got) == len(expected), (len(got), len(expected))
    assert sorted(got, key=_key) == sorted(expected, key=_key)
    if ordered_by is not None:
        i = (columns or df.columns).index(ordered_by)
        assert [r[i] for r in got] == [r[i] for r in expected]
