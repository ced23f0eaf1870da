"""Bag comparison of Spark results with DuckDB over the same parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = [
    "contacts", "visits", "leads", "uploads", "upload_lines", "places", "age_bands",
    "customer", "supplier", "part", "orders", "lineitem", "nation", "region", "events",
    "documents", "labels",
]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def sql_rows(tables: str, sql: str):
    res = duck(tables).execute(sql)
    return res.fetchall(), [d[0] for d in res.description]
