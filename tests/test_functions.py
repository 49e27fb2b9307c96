"""Column functions against goldens and plain-Python references."""

from __future__ import annotations

import os

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadforge.functions import emails as E
from leadforge.functions import html as H
from leadforge.functions import urls as U
from leadforge.functions.lists import join_or_na, parse_list_literal
from leadforge.functions.replies import reply_text_to_object
from tests import brute
from tests.conftest import data_root


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("x@example.com. Thanks now", ["x@example.com"]),
        ("_x@y.com", ["x@y.com"]),
        ("icon@2x.png", []),
        ("A@x.example a@x.example", ["A@x.example", "a@x.example"]),
        ("mail: info@hotel.de, info@hotel.de", ["info@hotel.de"]),
        ("", []),
    ],
)
def test_strict_goldens(spark, text, expected):
    assert one(spark, E.strict_emails, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("info (at) hotel (dot) de", ["info@hotel.de"]),
        ("info[@]hotel[.]de", ["info@hotel.de"]),
        ("INFO (AT) hotel.de", []),
        ("x@example.com. Thanks now", ["x@example.com.Thanks"]),
        ("kontakt(@)haus(.)de", ["kontakt@haus.de"]),
    ],
)
def test_relaxed_goldens(spark, text, expected):
    assert one(spark, E.relaxed_emails, text) == expected


def _pages(scale):
    root = os.path.join(data_root(), scale)
    con = duckdb.connect()
    return con.execute(
        f"SELECT page_id, html FROM read_parquet('{root}/site_pages.parquet') WHERE html IS NOT NULL"
    ).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_email_extraction_matches_python_reference(spark, scale):
    rows = _pages(scale)
    df = spark.createDataFrame(rows, "page_id bigint, html string").select(
        "page_id", E.strict_emails(F.col("html")).alias("s"), E.relaxed_emails(F.col("html")).alias("r"),
        H.anchor_hrefs(F.col("html")).alias("a"),
    )
    got = {r["page_id"]: (r["s"], r["r"], r["a"]) for r in df.collect()}
    for pid, html in rows:
        assert got[pid][0] == brute.strict(html), pid
        assert got[pid][1] == brute.relaxed(html), pid
        assert got[pid][2] == brute.anchors(html), pid


@settings(max_examples=30, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "@", ".", "x.de", " ", "_", "-", "Z9", "ä", "(at)", "png"]), max_size=25))
def test_strict_extraction_is_idempotent(spark, parts):
    text = "".join(parts)
    first = one(spark, E.strict_emails, text)
    again = one(spark, E.strict_emails, " ".join(first))
    assert again == first


@pytest.mark.parametrize(
    "root,href,expected",
    [
        ("https://a.com", "z", "https://a.com/z"),
        ("https://a.com", "../about", "https://a.com/about"),
        ("https://a.com", "x/./y/../z?q=1#f", "https://a.com/x/z?q=1#f"),
        ("https://a.com", "a/..", "https://a.com/"),
        ("https://a.com", "/p#top", "https://a.com/p#top"),
        ("https://a.com", "#top", "https://a.com/#top"),
        ("https://a.com", "?lang=en", "https://a.com/?lang=en"),
        ("https://a.com", "//b.com/x", "https://b.com/x"),
        ("http://a.com", "HTTPS://A.com/X", "HTTPS://A.com/X"),
        ("https://a.com", "mailto:x@a.com", None),
        ("https://a.com", "javascript:void(0)", None),
    ],
)
def test_resolve_against_root(spark, root, href, expected):
    df = spark.createDataFrame([(root, href)], "r string, h string")
    assert df.select(U.resolve_link(F.col("r"), F.col("h")).alias("o")).first()["o"] == expected


@pytest.mark.parametrize(
    "website,base,host",
    [
        (" www.x.example/home ", "https://www.x.example", "www.x.example"),
        ("HTTPS://WWW.X.EXAMPLE", "HTTPS://WWW.X.EXAMPLE", "www.x.example"),
        ("http://x.example:8080/a?b#c", "http://x.example:8080", "x.example:8080"),
        ("", None, None),
        (None, None, None),
    ],
)
def test_base_url(spark, website, base, host):
    df = spark.createDataFrame([(website,)], "w string")
    row = df.select(U.base_url(F.col("w")).alias("b"), U.website_host(F.col("w")).alias("h")).first()
    assert (row["b"], row["h"]) == (base, host)


def test_same_site_prefix_versus_host(spark):
    # A look-alike host passes a text prefix test but not an authority comparison.
    df = spark.createDataFrame([("https://a.com", "https://a.com.evil.org/x")], "b string, u string")
    row = df.select(
        F.col("u").startswith(F.col("b")).alias("prefix"),
        (U.authority(F.col("u")) == U.authority(F.col("b"))).alias("host"),
    ).first()
    assert row["prefix"] and not row["host"]


@pytest.mark.parametrize(
    "text,expected",
    [
        (None, []),
        ("   ", []),
        ("['a@x.de', 'b@y.de']", ["a@x.de", "b@y.de"]),
        ('["a@x.de", null, "a@x.de"]', ["a@x.de", "a@x.de"]),
        ("['a@x.de', None]", ["a@x.de"]),
        ("[]", []),
        ("a@x.de, b@y.de", ["a@x.de, b@y.de"]),
        (" a@x.de ", ["a@x.de"]),
        ("'a@x.de'", ["a@x.de"]),
    ],
)
def test_list_literal(spark, text, expected):
    assert one(spark, parse_list_literal, text) == expected


def test_join_or_na(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],)], "v array<string>")
    assert [r["o"] for r in df.select(join_or_na(F.col("v")).alias("o")).collect()] == ["a, b", "N/A"]


@pytest.mark.parametrize(
    "reply,expected",
    [
        ('{"classification": "EMEA"}', {"classification": "EMEA"}),
        ("{'classification': 'APAC'}", {"classification": "APAC"}),
        ('[{"category": "Office"}]', {"category": "Office"}),
        ('{"email": "a@b.de", "rooms": 3},', {"email": "a@b.de", "rooms": 3}),
        ('Sure!\n```json\n{"query": "x y"}\n```', {"query": "x y"}),
        ("{'a': None, 'b': True}", {"a": None, "b": True}),
        ("{'a': null}", None),
        ("I could not determine this.", None),
        (None, None),
        ("[1, 2]", None),
    ],
)
def test_reply_reading(reply, expected):
    import json

    out = reply_text_to_object(reply)
    assert (json.loads(out) if out is not None else None) == expected


def test_visible_text(spark):
    html = (
        "<html><head><title>A &amp; B</title><style>.x{}</style><script>var a='<p>no</p>';</script></head>"
        "<body><p>Zimmer</p><p>Wanderung&nbsp;und&#64;x</p><!-- hidden words --></body></html>"
    )
    df = spark.createDataFrame([(html,)], "h string")
    words = df.select(H.visible_words(F.col("h")).alias("w")).first()["w"]
    assert words == ["A", "&", "B", "Zimmer", "Wanderung", "und@x"]


def test_truncate(spark):
    df = spark.createDataFrame([("x" * 10_001,), ("y" * 10_000,)], "t string")
    out = [r["o"] for r in df.select(H.truncate_chars(F.col("t"), 10_000).alias("o")).collect()]
    assert out[0] == "x" * 10_000 + "..." and out[1] == "y" * 10_000


def test_rooms_mentioned(spark):
    df = spark.createDataFrame([("Unser Haus hat 111 Zimmer und 3 Suiten",), ("no count",)], "h string")
    assert [r["o"] for r in df.select(H.rooms_mentioned(F.col("h")).alias("o")).collect()] == [111, None]
