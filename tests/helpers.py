"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

MARKETPLACE_TABLES = [
    "categories",
    "members",
    "addresses",
    "phones",
    "listings",
    "purchases",
    "purchase_requests",
    "listing_changes",
    "listing_snapshots",
    "snapshot_archive",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every marketplace table registered as a view."""
    con = duckdb.connect()
    for name in MARKETPLACE_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.01")))
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return out


def as_multiset(rows) -> list[tuple]:
    return sorted(normalize(rows), key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, expected_rows, ordered: bool = False):
    got = [tuple(r) for r in spark_df.collect()]
    exp = [tuple(r) for r in expected_rows]
    if ordered:
        assert normalize(got) == normalize(exp)
    else:
        g, e = as_multiset(got), as_multiset(exp)
        assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
        assert g == e
