"""Entity matching, outreach, site facts, page texts and request tracking against plain loops."""

from __future__ import annotations

import datetime as dt
import html
import os
import re

import pytest

from leadforge.plans import leads, pages
from leadforge.sources.tables import Tables
from leadforge.streaming.tracking import track_requests
from tests import brute
from tests.conftest import data_root

SCALES = ["sf0.001", "odd"]


@pytest.fixture(params=SCALES)
def root(request):
    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def test_entity_match_takes_the_one_of_the_same_name(spark):
    root = os.path.join(data_root(), "sf0.01")
    got = {r.lead_id: r for r in leads.lead_entity_match(spark, root).collect()}
    listed = leads._leads_with_entities(Tables(spark, root)).collect()
    assert len(got) == len(listed)
    single = right = 0
    for r in listed:
        names = [x.result.name for x in r["items"] or [] if x.result is not None]
        same = [n for n in set(names) if n is not None and r.HotelName is not None and n.strip().lower() == r.HotelName.strip().lower()]
        if len(same) == 1 and names.count(same[0]) == 1:
            single, right = single + 1, right + (got[r.lead_id].name == same[0])
        found = got[r.lead_id]
        assert (found.score is None) == (not names) and (found.name is None or found.score >= 0.5)
    assert single > 10 and right >= 0.9 * single


def test_outreach_list(spark, root):
    groups = {r.lead_id: (r.group_id, r.group_size) for r in leads.lead_business_groups(spark, root).collect()}
    names = {r.lead_id: r.HotelName for r in Tables(spark, root).hotel_leads.collect()}
    offers = [(0, r.lead_id, r.SelectedEmail) for r in leads.best_email_select(spark, root).collect() if r.SelectedEmail not in (None, "N/A")]
    offers += [(1, r.lead_id, e) for r in leads.hotel_email_fallback(spark, root).collect() for e in r.emails]

    def place(email):
        words = set(re.findall(r"[^\W\d_]+", email.split("@")[0].lower()))
        if words & {"privacy", "datenschutz", "accessibility"}:
            return 9
        return next((k for k, names in enumerate(({"manager", "director", "gm"}, {"reception", "info"}, {"sales", "marketing", "operations"})) if words & names), 5)

    best = {}
    for source, lead, email in offers:
        group, rank = groups[lead][0], (source, place(email), lead, email)
        best[group] = min(best.get(group, rank), rank)
    want, taken = set(), set()
    for group, size in sorted(set(groups.values())):
        source, _, lead, email = best.get(group, (2, 0, group, None))
        if email and email.lower() in taken:
            source, email = 3, None
        taken.add((email or "").lower())
        want.add((group, size, lead, names[lead], email, ("model", "harvest", "none", "repeat")[source]))
    got = leads.outreach_list(spark, root).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def pieces(text):
    text = re.sub(r"(?is)<!--.*?(?:-->|$)|<script\b[^>]*>.*?(?:</script\s*>|$)|<style\b[^>]*>.*?(?:</style\s*>|$)", " ", text)
    cut = re.split(r"""(?s)<[A-Za-z/!?](?:=\s*(?:"[^"]*"|'[^']*')|[^>])*?>""", text)
    return [p for p in (re.sub(r"\s+", " ", html.unescape(c)).strip() for c in cut) if p]


def test_page_own_text(spark, root):
    current = {}
    for r in Tables(spark, root).site_pages.filter("html IS NOT NULL").collect():
        key = r.site_id, r.url
        current[key] = max(current.get(key, r), r, key=lambda x: (x.fetched_at, x.page_id))
    by_site, want = {}, {}
    for (site, _), r in current.items():
        by_site.setdefault(site, {})[r.page_id] = pieces(r.html)
    for texts in by_site.values():
        count = {}
        for found in texts.values():
            for p in set(found):
                count[p] = count.get(p, 0) + 1
        for page, found in texts.items():
            own = [p for p in found if count[p] < 3 or 10 * count[p] < len(texts) or brute.relaxed(p)]
            want[page] = (" ".join(own), len(found) - len(own))
    got = {r.page_id: (r.text, r.n_dropped) for r in pages.page_own_text(spark, root).collect()}
    assert got == want and sum(n for _, n in want.values()) > 0


def test_requests_are_tracked_over_restarts_and_late_replies(spark, scratch):
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    asked, said = f"{scratch}/asked", f"{scratch}/said"
    ask = "task string, request_key string, asked_at timestamp"
    say = "reply_id long, task string, request_key string, attempt int, reply string, received_at timestamp"

    def deliver(requests, replies):
        spark.createDataFrame(requests, ask).write.mode("append").parquet(asked)
        spark.createDataFrame(replies, say).write.mode("append").parquet(said)

    def report():
        streams = spark.readStream.schema(ask).parquet(asked), spark.readStream.schema(say).parquet(said)
        return {r.request_key: (r.status, r.reply_id) for r in track_requests(*streams, f"{scratch}/work").collect()}

    good, bad = '{"email": "a@b.example"}', "no idea"
    first = [(1, "site_facts", "a", 1, good, day(3)), (2, "site_facts", "b", 1, bad, day(4)), (3, "site_facts", "a", 2, good, day(5))]
    deliver([("site_facts", k, day(0)) for k in "abc"], first)
    assert report() == {"a": ("answered", 1)}
    deliver([("site_facts", "a", day(0)), ("site_facts", "d", day(40))], [*first, (4, "query", "x", 1, None, day(41))])
    assert report() == {"a": ("answered", 1), "b": ("overdue", None), "c": ("overdue", None)}
    # Late deliveries: an earlier reply to 'a', one in time for 'c', and one too late for 'b'.
    deliver([], [(5, "site_facts", "a", 1, good, day(2)), (6, "site_facts", "c", 1, good, day(30)), (7, "site_facts", "b", 2, good, day(31))])
    assert report() == report() == {"a": ("answered", 5), "b": ("overdue", None), "c": ("answered", 6)}


def test_no_request_is_overdue_without_a_time(spark, scratch):
    spark.createDataFrame([("query", "a", None), ("query", "b", dt.datetime(2026, 1, 1))], "task string, request_key string, asked_at timestamp").write.parquet(f"{scratch}/asked")
    say = "reply_id long, task string, request_key string, attempt int, reply string, received_at timestamp"
    spark.createDataFrame([(1, "query", "a", 1, "hotel", None)], say).write.parquet(f"{scratch}/said")
    streams = [spark.readStream.schema(spark.read.parquet(f"{scratch}/{name}").schema).parquet(f"{scratch}/{name}") for name in ("asked", "said")]
    assert track_requests(*streams, f"{scratch}/work").collect() == []
