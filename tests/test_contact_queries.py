"""Business groups, fetch lists, address history, team-page fallback and answer checks.

All rows, hosts, addresses and replies are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from leadforge.operators.components import connected_components
from leadforge.plans import leads, pages
from leadforge.sources.tables import SCHEMAS, read_table
from tests import brute

DAY = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def tables(spark, scratch):
    """Writes named tables to a folder: name -> (schema, rows); columns not given are null."""

    def write(**content):
        for name, (schema, rows) in content.items():
            df = spark.createDataFrame(rows, schema)
            others = {f.name: F.lit(None).cast(f.dataType) for f in SCHEMAS[name].fields if f.name not in df.columns}
            df.withColumns(others).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def smallest_reached(nodes, links):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(nodes):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def test_components_of_chains_stars_and_pairs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000), 300)
    links = list(zip(chain, chain[1:])) + [(2000, n) for n in range(2001, 2400)] + [(3001, 3000), (3000, 3001), (4000, 4000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in smallest_reached({n for p in links for n in p}, links).items() if n != 4000}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_leads_of_one_business(spark, tables):
    rows = [
        (5, "https://A.example/x", None), (2, "a.example", "['info@b.example']"), (9, None, "INFO@b.example, x@c.example"),
        (7, "nan", "[]"), (8, "nan", None), (4, " http://c.example ", "['X@C.example']"), (3, "d.example", ""),
    ]
    root = tables(hotel_leads=("lead_id long, website string, email string", rows))
    got = {tuple(r) for r in leads.lead_business_groups(spark, root).collect()}
    assert got == {(n, 2, 4) for n in (2, 4, 5, 9)} | {(n, n, 1) for n in (3, 7, 8)}


def test_pages_still_to_fetch(spark, tables):
    html = '<a href="/new#a">n</a> <a href="/new">n</a> <a href="HTTP://hotel.example/old">o</a> <a href="//other.example/x">x</a> <a href="/gone">g</a> <a href="?p=1">p</a>'
    stored = [
        (1, 1, "http://hotel.example", 200, html, DAY), (2, 1, "https://hotel.example/old", 200, None, DAY),
        (3, 1, "https://hotel.example/old", 503, None, DAY + dt.timedelta(1)), (4, 1, "https://hotel.example/gone", 404, None, DAY),
        (5, 1, "https://hotel.example/none#b", None, None, DAY), (6, 9, "https://inn.example/", 429, None, DAY),
    ]
    root = tables(
        sites=("site_id long, website string, listed_at timestamp", [(1, "Hotel.example", DAY), (2, "https://inn.example", DAY), (3, None, DAY)]),
        sitemaps=("sitemap_url string, site_id long, xml string, fetched_at timestamp", []),
        site_pages=("page_id long, site_id long, url string, http_status int, html string, fetched_at timestamp", stored),
    )
    got = {tuple(r) for r in pages.page_fetch_list(spark, root).collect()}
    assert got == {
        (1, "http://hotel.example/new", "missing"), (1, "HTTP://hotel.example/old", "failed"), (1, "http://hotel.example/?p=1", "missing"),
        (1, "https://hotel.example/none", "failed"), (2, "https://inn.example/", "failed"),
    }


def test_address_history_equals_a_plain_count(spark, sf001):
    rows = [r for r in read_table(spark, sf001, "site_pages").collect() if r.html is not None]
    current, seen = {}, defaultdict(list)
    for r in rows:
        key, order = (r.site_id, r.url), (r.fetched_at, r.page_id)
        current[key] = max(current.get(key, order), order)
    for r in rows:
        for email in brute.relaxed(r.html):
            seen[r.site_id, email].append((r.fetched_at, r.page_id, r.url))
    want = {
        (site, email, min(f)[0], max(f)[0], len({u for _, _, u in f}), any(current[site, u] == (at, page) for at, page, u in f))
        for (site, email), f in seen.items()
    }
    assert {tuple(r) for r in pages.site_email_history(spark, sf001).collect()} == want
