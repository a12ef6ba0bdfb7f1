"""Comparison of Spark results with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("hourly_rows", "daily_feed", "api_responses", "meta_snapshot", "done_ledger", "wiki_pageviews")


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(base_dir) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(normal(v) for v in row) for row in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(normal(v) for v in row) for row in df.collect()]


def normal(value):
    """One comparable form for values from either engine."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return int(value) if value.is_integer() else round(value, 9)
    if isinstance(value, bool):
        return ("bool", value)
    return value


def sort_key(row: tuple):
    return tuple((v is None, repr(v)) for v in row)


def assert_same_rows(spark_result, duck_result):
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, f"columns differ: {s_cols} != {d_cols}"
    s_sorted, d_sorted = sorted(s_rows, key=sort_key), sorted(d_rows, key=sort_key)
    if s_sorted != d_sorted:
        s_set, d_set = set(s_rows), set(d_rows)
        only_spark = [r for r in s_sorted if r not in d_set][:5]
        only_duck = [r for r in d_sorted if r not in s_set][:5]
        raise AssertionError(
            f"{len(s_rows)} rows vs {len(d_rows)} rows; only in Spark: {only_spark}; only in SQL: {only_duck}")
