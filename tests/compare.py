"""Helpers that compare a job's rows with the rows of its SQL statement in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("categories", "accounts", "shops", "products", "offers", "contacts", "purchases",
          "purchase_lines", "landed_files", "request_log", "cart_events", "ads", "pages",
          "documents", "articles", "article_tags", "tags")


def duck_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, tuple):  # includes pyspark Row
        return tuple(_norm(v) for v in value)
    if isinstance(value, list):
        return [_norm(v) for v in value]
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    return value


def normalized(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same(df, sql: str, root: str, ordered: bool = False):
    """The DataFrame equals the SQL result: same column names, same rows (any order)."""
    columns, expected = duck_rows(sql, root)
    assert df.columns == list(columns), (df.columns, columns)
    got_rows = df.collect()
    if ordered:
        got = [tuple(_norm(v) for v in r) for r in got_rows]
        want = [tuple(_norm(v) for v in r) for r in expected]
    else:
        got, want = normalized(got_rows), normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
