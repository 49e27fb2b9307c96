"""Worked cases for page text, links, addresses, replies, rules and the budgeted walk.

All rows, hosts and addresses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadforge.functions import emails as E
from leadforge.functions import html as H
from leadforge.functions import lists as L
from leadforge.functions import replies as R
from leadforge.operators import classify as C
from leadforge.operators.walks import budget_walk
from leadforge.plans import pages as page_plans
from leadforge.sources.tables import MODEL_REPLIES
from tests import brute

PAGES = "page_id long, site_id long, url string, http_status int, html string, fetched_at timestamp"


def values(spark, texts, f):
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    return [r.v for r in df.select("k", f(F.col("t")).alias("v")).orderBy("k").collect()]


def test_visible_text_keeps_bare_less_than_signs(spark):
    got = values(spark, ["<p>Preis < 100 EUR</p>", '<p title="a > b">x</p><b>y</b>', "a<br/>b", '<p title="open>z</p>'], H.visible_words)
    assert got == [["Preis", "<", "100", "EUR"], ["x", "y"], ["a", "b"], ["z"]]


def test_anchors_are_read_attribute_by_attribute(spark):
    pages = [
        '<a title="a > b" href="/x">', '<a class="k"href="/y">', "<a href='/1' href='/2'>", '<a data-href="/no" title=" href=\'/no\'">',
        '<A HREF = "/z">', '<abbr href="/no">', '<a\nid=h href="#t"><a href="/u">',
    ]
    assert values(spark, pages, H.anchor_hrefs) == [["/x"], ["/y"], ["/1"], [], ["/z"], [], ["#t", "/u"]]


def test_addresses_are_found_as_before_and_in_linear_time(spark):
    pages = ["write a@b.example-x@c.example, .d@e.example", "äfoo.bar@x.example", "a.b (at) c (dot) example", "x@y@z.example"]
    assert values(spark, pages, E.strict_emails) == [brute.strict(p) for p in pages]
    assert values(spark, pages, E.relaxed_emails) == [brute.relaxed(p) for p in pages]
    began = time.time()
    got = values(spark, ["ab." * 350_000 + " info@x.example", "ab.c-" * 200_000], E.relaxed_emails)
    assert got == [["info@x.example"], []]
    assert time.time() - began < 20


def test_list_literals(spark):
    texts = ["['a@x.de', 'b@x.de',]", "['a@x.de'], b@x.de", '["a", None, "a"]', "[]", "a@x.de, b@x.de", None, "['it\\'s']", "[a@x.de]"]
    assert values(spark, texts, L.parse_list_literal) == [
        ["a@x.de", "b@x.de"], ["['a@x.de'], b@x.de"], ["a", "a"], [], ["a@x.de, b@x.de"], [], ["it's"], ["[a@x.de]"],
    ]


def test_reply_bodies_and_cut_off_escapes(spark):
    assert values(spark, ['{"a":1}', '{"a":1} x', '{"a":1,"a":2}', "", None, "NaN", "3"], R.body_parses) == [True, False, True, False, False, False, True]
    got = values(spark, ['{"email": "a \\ud83d"}', "{'email': None}"], lambda t: R.object_fields(R.reply_object(t)).getItem("email"))
    assert got == ["a ?", None]


@pytest.mark.parametrize(
    "country, address, region",
    [
        (None, "12 Main St, Los Angeles, CA", "United States"), (None, "1 Elm St, Dover, DE", "United States"),
        (None, "3 Oak St, Gary, IN", "United States"), (None, "Seeburg, BW 11229, DE", "EMEA"),
        ("Canada", "Toronto, CA", "North America"), (None, "Ottawa, ON K1A 0B1, CA", "North America"),
        (None, "Remote", "Virtual"), (None, "Remotesberg 3, Wien, Austria", "EMEA"),
    ],
)
def test_region_rule(spark, country, address, region):
    df = spark.createDataFrame([(country, address, None)], "c string, a string, n string")
    assert df.select(C.region_7(F.col("c"), F.col("a"), F.col("n"))).first()[0] == region


def test_facility_rule_matches_whole_words(spark):
    df = spark.createDataFrame(
        [(0, None, "1 K St, Washington, DC"), (1, None, "4 Miller St"), (2, None, "Mobile, Alabama"), (3, None, "2 Small Ln"),
         (4, "Leipzig DC", "x"), (5, "Stahlwerk Nord", "x"), (6, "Old Mill", "x"), (7, "Outlet 4", "x")],
        "k int, n string, a string",
    )
    got = [r[0] for r in df.orderBy("k").select(C.facility_rule(F.col("n"), F.col("a"))).collect()]
    assert got == [None, None, None, None, "Distribution Center", "Manufacturing Facility", "Manufacturing Facility", "Retail Store"]


def walk(spark, pages, mode, budget=10, base="https://hotel-huber.example"):
    when = dt.datetime(2026, 1, 1)
    rows = [(k, 1, u, status, html, when) for k, (u, status, html) in enumerate(pages)]
    seeds = spark.createDataFrame([(1, base, base, 0)], "site_id long, base_url string, url string, seed_rank int")
    out = budget_walk(seeds, spark.createDataFrame(rows, PAGES), budget, mode).collect()
    return {r.url.removeprefix(base): r for r in out}


def test_walk_passes_dead_links_and_reads_the_last_page(spark):
    base = "https://hotel-huber.example"
    dead = "".join(f'<a href="/a{k:02}">' for k in range(25))
    chain = [(base + "/", 200, f'{dead}<a href="/p1">')] + [
        (f"{base}/p{k}", 200, f'<a href="/p{k + 1}">') for k in range(1, 9)
    ]
    got = walk(spark, [*chain, (f"{base}/p9", 200, "mail z@hotel-huber.example")], "visited")
    assert got["/p9"].emails == ["z@hotel-huber.example"]
    assert sum(r.ok for r in got.values()) == 10 and not got["/a24"].ok


def test_walk_stays_on_its_host_and_skips_error_pages(spark):
    base = "https://hotel-huber.example"
    pages = [
        (base + "/", 200, '<a href="http://hotel-huber.example/http"><a href="https://hotel-huber.example.mirror.example/x"><a href="/gone">'),
        ("http://hotel-huber.example/http", 200, "h@hotel-huber.example"),
        ("https://hotel-huber.example.mirror.example/x", 200, "no@mirror.example"),
        (base + "/gone", 404, "no@hotel-huber.example"),
    ]
    got = walk(spark, pages, "visited")
    assert set(got) == {"", "http://hotel-huber.example/http", "/gone"}
    assert sorted(e for r in got.values() for e in r.emails) == ["h@hotel-huber.example"]


def test_walk_takes_contact_pages_first(spark):
    base = "https://hotel-huber.example"  # holds "uber", which marks contact pages in a link
    pages = [(base + "/", 200, '<a href="/a"><a href="/kontakt">'), (base + "/a", 200, ""), (base + "/kontakt", 200, "")]
    assert set(walk(spark, pages, "tried", budget=2)) == {"", "/kontakt"}


@pytest.mark.parametrize("query", [page_plans.page_text, page_plans.page_own_text])
def test_python_gets_long_texts_in_small_batches(spark, scratch, monkeypatch, query):
    @F.pandas_udf("string")
    def checked(texts: pd.Series) -> pd.Series:
        assert len(texts) <= 1000 and texts.str.len().sum() < 10_000_000
        return texts

    monkeypatch.setattr(H, "unescape_entities", checked)
    session = spark.newSession()  # whatever other tests set, Spark's defaults stand here
    rows = session.range(0, 3000, 1, 1).selectExpr(
        "id AS page_id", "1L AS site_id", "concat('https://a.example/', id) AS url", "200 AS http_status", "'text/html' AS content_type",
        "repeat('Zimmer frei ', IF(id < 24, 80000, 1)) AS html", "timestamp'2026-01-01' AS fetched_at",
    )
    rows.write.parquet(f"{scratch}/site_pages.parquet")
    session.sql("SELECT 1L AS company_id, 'Zimmer' AS CompanyName, '' AS CompanyDescription").write.parquet(f"{scratch}/companies.parquet")
    session.createDataFrame([], MODEL_REPLIES).write.parquet(f"{scratch}/model_replies.parquet")
    query(session, scratch).write.format("noop").mode("overwrite").save()
