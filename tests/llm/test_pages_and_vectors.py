"""Vector search, web archives and page text, on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import time

import numpy as np
import pytest

from leadforge.llm import main_text, topk, warc
from leadforge.session import scratch_path

PAGES = "page_id long, url string, html string, digest string"


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(9, 12))
    vectors = (centres[rng.integers(0, 9, 900)] + 0.1 * rng.normal(size=(900, 12))).astype(np.float32)
    vectors[50:60] = vectors[0]  # ties
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    odd = [(1000, None, 0), (1050, [float("nan")] * 12, 0), (1051, [None] * 12, 0), (None, [1.0] * 12, 0), (1100, [1.0, 2.0], 0), (1101, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int").repartition(3)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.nearest(table).collect()}
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    want = {}
    for q in range(0, 900, 50):
        scores = whole @ whole[q]
        order = [k for k in np.lexsort((np.arange(900), -scores)) if k != q][:5]
        want |= {(q, n + 1): (k, scores[k]) for n, k in enumerate(order)}
    assert got == want
    assert topk.nearest(table.limit(0)).collect() == []


def test_scores_beyond_double_precision_are_exact(spark):
    rng = np.random.default_rng(6)
    whole = rng.integers(-(2**27), 2**27, (120, 30))
    rows = [(k, (v / 256).tolist(), 0) for k, v in enumerate(whole)]
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")).collect()}
    for q in (0, 50, 100):
        exact = sorted(((-sum(int(a) * int(b) for a, b in zip(whole[k], whole[q])), k) for k in range(120) if k != q))[:5]
        assert [got[q, n + 1] for n in range(5)] == [(k, -s) for s, k in exact]


def test_archives_round_trip(spark):
    rows = [(1, "http://a.example/x y", "same"), (2, None, "same"), (3, "http://a.example/3", None), (4, "u", ""), (5, "u", "é\r\n\r\nz" * 9000), (6, "u", "one")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], PAGES)
    index = warc.write_archives(pages, scratch_path(spark, "archive-test"))
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    last = {"same": 2, "": 4}
    for i, _, html in rows:
        payload = (html or "").encode()
        whole = last.get(html or "", i)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[i].payload_bytes, got[i].refers_to) == (len(payload), None if whole == i else whole)
        assert got[i].payload == (payload if whole == i else None)
    assert got[1].url == "http://a.example/x%20y"
    some = warc.read_records(index.where("page_id IN (3, 5)")).collect()
    assert sorted(r.page_id for r in some) == [3, 5]
    assert warc.read_records(warc.write_archives(pages.limit(0), scratch_path(spark, "archive-test"))).collect() == []


def page(body, before="", after=""):
    return (
        f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home page</a></nav>{before}"
        f"<article>{body}</article>{after}<footer>&copy; someone and others</footer></body></html>"
    )


def test_main_text(spark):
    story = "<h1>A &amp; B</h1><p>One <b>bold</b>\n line<br>more<p>Two &lt;3<div class='ad'>Buy now</div><p>Three"
    bare = "<div class='menu'>Start Shop Contact</div><div><p>" + "word " * 60 + "</p><p>end</p></div><div id=comments><p>nice text</p></div>"
    rows = [
        (1, page(story, "<div class=ad>An advert of some length here</div>", "<div class='comments'><p>I liked it a lot</p></div>")),
        (2, bare), (3, None), (4, ""), (5, "<p></p>"), (6, page("<p>Short.</p>")), (7, "1 < 2 only text"),
        (8, page("<p>One two.</p><p class='ad'>Buy <b>it</b> now</p><p>Three<p id=notice>Moved<h2>Four</h2>")),
    ]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame([(i, "u", h, "x") for i, h in rows], PAGES)).collect()}
    assert got[1] == "A & B\n\nOne bold line more\n\nTwo <3\n\nThree"
    assert got[2] == " ".join(["word"] * 60) + "\n\nend"
    assert got[8] == "One two.\n\nThree\n\nFour"
    assert (got[3], got[4], got[5], got[6], got[7]) == ("", "", "", "Short.", "1 < 2 only text")


def test_main_text_in_elements_named_after_what_is_beside_them():
    story, comments = "<h1>Title</h1><p>" + "word " * 30 + "</p>", "<div id=comments><article><p>I liked it a lot</p></article></div>"
    want = "Title\n\n" + " ".join(["word"] * 30)
    for name in ("layout with-sidebar", "container no-sidebar", "has-comments post"):
        assert main_text.main_text(f"<body><div class='{name}'><div>{story}</div></div></body>", {}) == want
    for outer in ("div class=sidebar", "form", "header"):
        for inner in ("article", "main"):
            marked = f"<body><{outer}><{inner}>{story}</{inner}></{outer.split()[0]}>{comments}<div class='site-footer'>Imprint</div></body>"
            assert main_text.main_text(marked, {}) == want


BODY = "word " * 30


@pytest.mark.parametrize("page, want", [
    ("<article><h1>Title</h1><section><p>{}</p></section></article>", "Title\n\n{}"),
    ("<article><div><div>Title</div></div><div><section><p>{}</p></section></div></article>", "Title\n\n{}"),
    ("<article><header class=article-header><h1>Title</h1></header><p>{}</p><x-odd>End</x-odd></article>", "Title\n\n{}\n\nEnd"),
    ("<article><p>{} <span class='ad'>Buy <span>it</span> now</span>on</p><ins class=adsbygoogle>Buy</ins><a class='share'>Tell all</a></article>", "{} on"),
    ("<article><p>Foo <button>x</button> bar</p><p>{}</p></article>", "Foo bar\n\n{}"),
    ("<article><p class=\"a\"\">{}</p><p title='a > b'>c</p></article>", "{}\n\nc"),
    ("<header><h1>Site</h1></header><main><h1>Title</h1><p>{}</p></main><footer>End</footer>", "Title\n\n{}"),
    ("<article><p>{}</p></article><article><p>A teaser</p></article><div class=menu><p>x</p></div>", "{}"),
])
def test_main_text_of_common_layouts(page, want):
    assert main_text.main_text(page.format(BODY), {"article": 1.0, "section": 40.0, "div": 40.0}) == want.format(BODY.strip())


def test_main_text_of_long_pages_takes_time_in_proportion():
    began = time.monotonic()
    assert main_text.main_text("<article><ul>" + "<li>item" * 150_000 + "</ul></article>", {}).count("item") == 150_000
    assert main_text.main_text("<div>" * 200_000 + "<p>text</b></i></p>" * 10_000, {}).count("text") == 10_000
    assert main_text.main_text("<article>" * 50_000 + "text" + "</article>" * 50_000, {}) == "text"
    assert time.monotonic() - began < 30


def test_main_text_of_an_empty_table(spark):
    assert main_text.extract(spark.createDataFrame([], PAGES)).collect() == []
