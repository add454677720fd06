"""Helpers to compare a Spark job's result with an independent DuckDB statement."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

from kiln.sources.tables import table_path

RAW_TABLES = ("students", "courses", "enrollment", "assessment", "payments")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("dec", decimal.Decimal(v).normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, datetime.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = multiset(spark_rows), multiset(sql_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark={sum(a.values())} sql={sum(b.values())}\n only spark: {only_a}\n only sql: {only_b}"


def same(spark_rows, sql_rows) -> bool:
    return multiset(spark_rows) == multiset(sql_rows)
