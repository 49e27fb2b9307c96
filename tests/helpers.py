"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

TABLES = [
    "locations", "sites", "site_pages", "sitemaps", "hotel_leads", "companies",
    "service_replies", "model_replies",
]


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def spark_rows(df):
    cols = df.columns
    return cols, Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def duckdb_rows(root: str, sql: str, cols):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(row[i]) for i in idx) for row in cur.fetchall())


def assert_same(df, root: str, sql: str):
    cols, got = spark_rows(df)
    want = duckdb_rows(root, sql, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
