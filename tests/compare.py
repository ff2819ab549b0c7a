"""Bag comparison of a Spark result with a DuckDB check query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "users", "courses", "instructors", "campaigns", "enrollments", "course_views",
    "completions", "feedbacks", "user_interactions",
)


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_bag(spark_rows, duck_rows, ordered: bool = False):
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}"
    a = spark_rows if ordered else sorted(spark_rows, key=_sort_key)
    b = duck_rows if ordered else sorted(duck_rows, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"column counts differ at row {i}: {x} vs {y}"
        assert all(_close(p, q) for p, q in zip(x, y)), f"row {i} differs:\n spark     {x}\n duckdb    {y}"


def check_against_sql(df, con, sql, ordered: bool = False, columns=None):
    if columns is not None:
        assert df.columns == list(columns), f"columns {df.columns} != {list(columns)}"
    assert_same_bag(rows_of_spark(df), rows_of_duck(con, sql), ordered=ordered)
