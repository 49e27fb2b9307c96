"""Page and site queries against a plain-Python statement of their rules."""

from __future__ import annotations

import os
import re

import duckdb
import pytest

from leadforge.plans import pages
from tests import brute
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]


def load(root, table):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{root}/{table}.parquet')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


ROOT_RE = re.compile(r"^([^:/?#\s]+)://([^/?#]*)")


def root_of_url(u):
    m = ROOT_RE.match(u)
    return f"{m.group(1)}://{m.group(2)}" if m and m.group(2) else None


def authority(u):
    m = ROOT_RE.match(u or "")
    return m.group(2) if m and m.group(2) else None


def fold(path):
    segs = path.split("/")
    out = []
    for s in segs:
        if s == "..":
            out = out[:-1]
        elif s != ".":
            out.append(s)
    if segs and segs[-1] in (".", ".."):
        out.append("")
    return "/".join(out)


def resolve(root, href):
    if re.match(r"(?i)^https?://", href):
        return href
    if href.startswith("//"):
        return root.split(":", 1)[0] + ":" + href
    if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", href):
        return None
    if href.startswith("/"):
        return root + href
    if href.startswith("#") or href.startswith("?"):
        return root + "/" + href
    path = re.match(r"^[^?#]*", href).group(0)
    return root + "/" + fold(path) + href[len(path):]


def base_url(website):
    if website is None or not website.strip(" "):
        return None
    t = website.strip(" ")
    if "://" not in t:
        t = "https://" + t
    return root_of_url(t)


def current(rows):
    best = {}
    for r in rows:
        k = r["url"]
        if k not in best or (r["fetched_at"], r["page_id"]) > (best[k]["fetched_at"], best[k]["page_id"]):
            best[k] = r
    return best


@pytest.mark.parametrize("scale", SCALES)
def test_site_links(spark, scale):
    root = os.path.join(data_root(), scale)
    want = set()
    for p in load(root, "site_pages"):
        if p["html"] is None:
            continue
        r = root_of_url(p["url"])
        for h in brute.anchors(p["html"]):
            u = resolve(r, h) if r else None
            if u is not None and authority(u) == authority(p["url"]):
                want.add((p["page_id"], p["site_id"], u))
    got = {tuple(r) for r in pages.site_links(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_site_emails(spark, scale):
    root = os.path.join(data_root(), scale)
    rows = [p for p in load(root, "site_pages") if p["html"] is not None]
    per_site = {}
    best = {}
    for r in rows:
        k = (r["site_id"], r["url"])
        if k not in best or (r["fetched_at"], r["page_id"]) > (best[k]["fetched_at"], best[k]["page_id"]):
            best[k] = r
    for (sid, _), r in best.items():
        s = per_site.setdefault(sid, [set(), 0])
        s[0] |= set(brute.relaxed(r["html"]))
        s[1] += 1
    want = {}
    for site in load(root, "sites"):
        mails, n = per_site.get(site["site_id"], [set(), 0])
        lst = sorted(mails)
        want[site["site_id"]] = (tuple(lst), ", ".join(lst) if lst else "N/A", n)
    got = {r["site_id"]: (tuple(r["emails"]), r["emails_text"], r["n_pages"]) for r in pages.site_emails(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_crawl_depth(spark, scale):
    root = os.path.join(data_root(), scale)
    cur = current(load(root, "site_pages"))

    def links(u, b):
        # The base url shares one fetch with the same url and a trailing slash.
        fetches = [cur[x] for x in ((b, b + "/") if u in (b, b + "/") else (u,)) if x in cur]
        p = max(fetches, key=lambda r: (r["fetched_at"], r["page_id"]), default=None)
        if p is None or p["html"] is None:
            return []
        r = root_of_url(u)
        return [x for x in (resolve(r, h) for h in brute.anchors(p["html"])) if x is not None]

    want = set()
    for s in load(root, "sites"):
        b = base_url(s["website"])
        if b is None:
            continue
        seen = {b: 0}
        level = [b]
        for d in (1, 2):
            nxt = []
            for u in level:
                for v in links(u, b):
                    if v.startswith(b) and v not in seen:
                        seen[v] = d
                        nxt.append(v)
            level = nxt
        want |= {(s["site_id"], u, d) for u, d in seen.items()}
    got = {tuple(r) for r in pages.crawl_depth(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_site_email_reach_approx(spark, scale):
    root = os.path.join(data_root(), scale)
    addresses = {}
    page_count = {}
    for p in load(root, "site_pages"):
        if p["html"] is None:
            continue
        found = brute.relaxed(p["html"])
        for domain in {e.rsplit("@", 1)[1].lower() for e in found}:
            page_count[domain] = page_count.get(domain, 0) + 1
        for e in found:
            addresses.setdefault(e.rsplit("@", 1)[1].lower(), set()).add(e)
    got = {r["domain"]: (r["distinct_emails"], r["pages"]) for r in pages.site_email_reach_approx(spark, root).collect()}
    assert set(got) == set(addresses)
    errors = [abs(got[d][0] - len(a)) / len(a) for d, a in addresses.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert {d: n for d, (_, n) in got.items()} == page_count


@pytest.mark.parametrize("scale", SCALES)
def test_page_links(spark, scale):
    root = os.path.join(data_root(), scale)
    want = set()
    for p in load(root, "site_pages"):
        if p["html"] is not None:
            for i, h in enumerate(brute.anchors(p["html"]), start=1):
                want.add((p["page_id"], i, h))
    rows = pages.page_links(spark, root).collect()
    assert len(rows) == len(want)
    assert {tuple(r) for r in rows} == want


@pytest.mark.parametrize("scale", SCALES)
def test_contact_links(spark, scale):
    root = os.path.join(data_root(), scale)
    terms = ("about", "contact", "über", "kontakt", "uber")
    want = set()
    for p in load(root, "site_pages"):
        if p["html"] is None:
            continue
        r = root_of_url(p["url"])
        for h in brute.anchors(p["html"]):
            u = resolve(r, h) if r else None
            if u is not None and authority(u) == authority(p["url"]) and any(t in h.lower() for t in terms):
                want.add((p["page_id"], p["site_id"], u))
    got = {tuple(r) for r in pages.contact_links(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_site_stats(spark, scale):
    root = os.path.join(data_root(), scale)
    rows = load(root, "site_pages")
    latest = {}
    for r in rows:
        k = (r["site_id"], r["url"])
        if k not in latest or (r["fetched_at"], r["page_id"]) > (latest[k]["fetched_at"], latest[k]["page_id"]):
            latest[k] = r
    # E-mails come from each url's latest fetch that has html (as site_emails reads
    # pages); ok_pages looks at the latest fetch whatever it holds.
    with_html = {}
    for r in rows:
        k = (r["site_id"], r["url"])
        if r["html"] is not None and (
            k not in with_html or (r["fetched_at"], r["page_id"]) > (with_html[k]["fetched_at"], with_html[k]["page_id"])
        ):
            with_html[k] = r
    mails = {}
    for (sid, _), r in with_html.items():
        mails.setdefault(sid, set()).update(brute.relaxed(r["html"]))
    want = {}
    for s in load(root, "sites"):
        sid = s["site_id"]
        mine = [r for r in rows if r["site_id"] == sid]
        cur = [r for (k, _), r in latest.items() if k == sid]
        want[sid] = (
            len(mine),
            len({r["url"] for r in mine}),
            sum(1 for r in cur if r["http_status"] == 200 and r["html"] is not None),
            len(mails.get(sid, set())),
        )
    got = {r["site_id"]: (r["fetch_rows"], r["urls"], r["ok_pages"], r["emails"]) for r in pages.site_stats(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_page_and_truncated_text(spark, scale):
    root = os.path.join(data_root(), scale)
    words = {p["page_id"]: brute.visible_words(p["html"]) for p in load(root, "site_pages") if p["html"] is not None}
    got = {r["page_id"]: (r["text"], r["n_words"]) for r in pages.page_text(spark, root).collect()}
    assert got == {k: (" ".join(w[:1000]), len(w)) for k, w in words.items()}
    cut = {}
    for k, w in words.items():
        t = " ".join(w)
        cut[k] = (t[:10_000] + "...", True) if len(t) > 10_000 else (t, False)
    got = {r["page_id"]: (r["text"], r["cut"]) for r in pages.truncate_text(spark, root).collect()}
    assert got == cut


def website_host(website):
    if website is None:
        return None
    t = website.strip(" ")
    if "://" not in t:
        t = "https://" + t
    m = ROOT_RE.match(t)
    return m.group(2).lower() if m and m.group(2) else None


def sites_by_host(root):
    hosts = {}
    for s in load(root, "sites"):
        b = base_url(s["website"])
        if b is not None:
            hosts.setdefault(authority(b).lower(), []).append(s["site_id"])
    return hosts


@pytest.mark.parametrize("scale", SCALES)
def test_lead_contact_sheet(spark, scale):
    from leadforge.plans import leads

    root = os.path.join(data_root(), scale)
    place = {r["lead_id"]: r for r in leads.hotel_place_enrich(spark, root).collect()}
    chosen = {r["lead_id"]: r["SelectedEmail"] for r in leads.best_email_select(spark, root).collect()}
    site_mail = {r["site_id"]: set(r["emails"]) for r in pages.site_emails(spark, root).collect()}
    hosts = sites_by_host(root)
    want = {}
    for lead in load(root, "hotel_leads"):
        p = place[lead["lead_id"]]
        mails = set()
        for sid in hosts.get(website_host(lead["website"]), []):
            mails |= site_mail.get(sid, set())
        want[lead["lead_id"]] = (
            lead["HotelName"], p["name"], p["website"], p["formatted_address"],
            chosen.get(lead["lead_id"]), tuple(sorted(mails)),
        )
    got = {
        r["lead_id"]: (r["HotelName"], r["place_name"], r["place_website"], r["place_address"], r["selected_email"], tuple(r["site_emails"]))
        for r in leads.lead_contact_sheet(spark, root).collect()
    }
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_hotel_email_fallback(spark, scale):
    from leadforge.plans import leads

    root = os.path.join(data_root(), scale)
    place = {r["lead_id"]: r["adr_address"] for r in leads.hotel_place_enrich(spark, root).collect()}
    per_site = {}
    latest = {}
    for r in load(root, "site_pages"):
        if r["html"] is None:
            continue
        k = (r["site_id"], r["url"])
        if k not in latest or (r["fetched_at"], r["page_id"]) > (latest[k]["fetched_at"], latest[k]["page_id"]):
            latest[k] = r
    for (sid, _), r in latest.items():
        per_site.setdefault(sid, set()).update(brute.strict(r["html"]))
    hosts = sites_by_host(root)
    want = {}
    for lead in load(root, "hotel_leads"):
        addr = brute.strict(place[lead["lead_id"]] or "")
        if addr:
            want[lead["lead_id"]] = (tuple(addr), "address")
            continue
        mails = set()
        for sid in hosts.get(website_host(lead["website"]), []):
            mails |= per_site.get(sid, set())
        want[lead["lead_id"]] = (tuple(sorted(mails)), "site" if mails else "none")
    got = {r["lead_id"]: (tuple(r["emails"]), r["source"]) for r in leads.hotel_email_fallback(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_site_url_lists_from_walk_facts(spark, scale):
    from leadforge.operators.pages import site_url_lists
    from leadforge.operators.walks import walk_facts
    from leadforge.sources.tables import Tables

    t = Tables(spark, os.path.join(data_root(), scale))
    facts, _ = walk_facts(t.site_pages)
    links = facts.select("url", "hrefs")
    alone = {tuple(r) for r in site_url_lists(t.sites, t.sitemaps, t.site_pages).collect()}
    shared = {tuple(r) for r in site_url_lists(t.sites, t.sitemaps, t.site_pages, links).collect()}
    assert alone == shared
