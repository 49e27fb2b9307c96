"""Operators over fetched pages, sites and sitemaps.

Page-level work (e-mail extraction, link extraction, visible text) runs once per
page row inside the scan stage; only the small derived columns (arrays of
addresses or links) travel through shuffles, never ``html``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.functions import emails as E
from leadforge.functions import html as H
from leadforge.functions import urls as U
from leadforge.functions.lists import explode_items, join_or_na
from leadforge.functions.sitemaps import sitemap_locs
from leadforge.operators.latest import latest_rows
from leadforge.session import checkpoint_root


def empty_strings():
    return F.array().cast("array<string>")

# A site root url: scheme://authority with at most a trailing '/'.
START_PAGE_URL = r"^[^:/?#]+://[^/?#]*/?$"

# Terms in a link that mark contact or about pages (lower-case href).
CONTACT_TERMS = ["about", "contact", "über", "kontakt", "uber"]


def fetched(site_pages: DataFrame) -> DataFrame:
    """Page rows that hold html."""
    return site_pages.filter(F.col("html").isNotNull())


def page_emails(site_pages: DataFrame, relaxed: bool) -> DataFrame:
    """page_id, emails for every page row with html."""
    fn = E.relaxed_emails if relaxed else E.strict_emails
    return fetched(site_pages).select("page_id", fn(F.col("html")).alias("emails"))


def current_fetches(site_pages: DataFrame, columns: list[str], keys=("url",)) -> DataFrame:
    """Latest fetch per url (ties: higher page_id), carrying ``columns``."""
    cols = list(dict.fromkeys([*keys, "fetched_at", "page_id", *columns]))
    return latest_rows(site_pages.select(*cols), list(keys), ["fetched_at", "page_id"])


def current_site_pages_emails(site_pages: DataFrame, relaxed: bool = True) -> DataFrame:
    """site_id, url, emails of the latest fetch with html per (site_id, url)."""
    with_mail = fetched(site_pages).select(
        "site_id",
        "url",
        "fetched_at",
        "page_id",
        (E.relaxed_emails if relaxed else E.strict_emails)(F.col("html")).alias("emails"),
    )
    return latest_rows(with_mail, ["site_id", "url"], ["fetched_at", "page_id"])


def site_email_lists(sites: DataFrame, site_pages: DataFrame, relaxed: bool = True) -> DataFrame:
    """One row per site: sorted distinct e-mails of its current pages, text form, page count.

    One aggregation per site gives both results from one read of the pages: each
    current page contributes one row per address (one empty row when it has
    none), pages are counted on their first row, and the address set is built
    with map-side de-duplication, so a site with a large share of the pages
    reaches its final task as per-task address sets, never as page lists.
    """
    current = current_site_pages_emails(site_pages, relaxed)
    rows = current.select("site_id", F.posexplode_outer("emails").alias("pos", "email"))
    per_site = rows.groupBy("site_id").agg(
        F.count(F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, F.lit(1))).alias("n_pages"),
        F.array_sort(F.collect_set("email")).alias("emails"),
    )
    out = (
        sites.select("site_id")
        .join(per_site, "site_id", "left")
        .select(
            "site_id",
            F.coalesce("emails", empty_strings()).alias("emails"),
            F.coalesce(F.col("n_pages"), F.lit(0)).cast("bigint").alias("n_pages"),
        )
    )
    return out.select("site_id", "emails", join_or_na(F.col("emails")).alias("emails_text"), "n_pages")


def page_links(site_pages: DataFrame) -> DataFrame:
    """page_id, pos (1-based, text order), href for every anchor of pages with html."""
    links = explode_items(fetched(site_pages), ["page_id"], H.anchor_hrefs(F.col("html")), "href", pos="pos0")
    return links.select("page_id", (F.col("pos0") + 1).cast("int").alias("pos"), "href")


def is_contact_href(href):
    lowered = F.lower(href)
    cond = None
    for term in CONTACT_TERMS:
        c = F.instr(lowered, term) > 0
        cond = c if cond is None else (cond | c)
    return cond


def site_links(site_pages: DataFrame, contact_only: bool = False) -> DataFrame:
    """Same-authority resolved links per page (distinct page_id, url).

    Links are resolved against the page's site root, filtered and de-duplicated
    inside each page's row (page_id identifies one fetch), so the job is a scan
    with no shuffle.  ``contact_only`` keeps hrefs that look like contact or
    about pages.
    """
    pages = fetched(site_pages).select("page_id", "site_id", "url", H.anchor_hrefs(F.col("html")).alias("hrefs"))
    return links_of_own_site(pages, contact_only)


def links_of_own_site(pages: DataFrame, contact_only: bool = False) -> DataFrame:
    """``site_links`` of pages whose anchors are read already: page_id, site_id, url, hrefs."""
    pages = pages.withColumnRenamed("url", "page_url")
    root = U.url_root(F.col("page_url"))
    authority = U.authority(F.col("page_url"))
    hrefs = F.filter("hrefs", is_contact_href) if contact_only else F.col("hrefs")
    same_site = F.filter(
        F.transform(hrefs, lambda h: U.resolve_link(root, h)),
        lambda u: u.isNotNull() & (U.authority(u) == authority),
    )
    return explode_items(pages, ["page_id", "site_id"], F.array_distinct(same_site), "url")


def page_visible_text(site_pages: DataFrame, max_words: int = 1000) -> DataFrame:
    """page_id, first ``max_words`` words of visible text, and the word count before the cut."""
    words = fetched(site_pages).select("page_id", H.visible_words(F.col("html")).alias("words"))
    return words.select(
        "page_id",
        H.first_words(F.col("words"), max_words).alias("text"),
        F.size("words").cast("int").alias("n_words"),
    )


def page_truncated_text(site_pages: DataFrame, max_chars: int = 10_000) -> DataFrame:
    words = fetched(site_pages).select("page_id", H.visible_words(F.col("html")).alias("words"))
    text = F.array_join(F.col("words"), " ")
    return words.select(
        "page_id",
        H.truncate_chars(text, max_chars).alias("text"),
        (F.length(text) > max_chars).alias("cut"),
    )


def site_bases(sites: DataFrame) -> DataFrame:
    """site_id, base_url (scheme://authority as written), host (lower case)."""
    base = U.base_url(F.col("website"))
    return sites.select("site_id", base.alias("base_url"), F.lower(U.authority(base)).alias("host"))


def sitemap_url_lists(sitemaps: DataFrame) -> DataFrame:
    urls = sitemap_locs(F.col("xml"))
    return sitemaps.select("site_id", urls.alias("urls")).select(
        "site_id", "urls", F.size("urls").cast("int").alias("n")
    )


def start_fetches(bases: DataFrame, site_pages: DataFrame, columns: list[str]) -> DataFrame:
    """Per site, the latest fetch of base_url or base_url + '/' (taken together).

    Returns site_id, base_url and ``columns`` of the winning fetch; sites without
    such a fetch are absent.
    """
    candidates = bases.filter(F.col("base_url").isNotNull()).select(
        "site_id", "base_url", F.explode(F.array("base_url", F.concat("base_url", F.lit("/")))).alias("url")
    )
    wanted = list(dict.fromkeys(["url", "fetched_at", "page_id", *columns]))
    # Only root-like urls can be a start page; the filter runs in the scan stage.
    roots = site_pages.filter(F.col("url").rlike(START_PAGE_URL)).select(*wanted)
    hits = candidates.join(roots, "url")
    # base_url follows from site_id, so grouping by site_id alone keeps the
    # result partitioned by the key the callers join on.
    return latest_rows(
        hits.select("site_id", "base_url", *[c for c in wanted if c != "url"]),
        ["site_id"],
        ["fetched_at", "page_id"],
    ).select("site_id", "base_url", *[c for c in wanted if c != "url"])


def either_root(url: Column) -> Column:
    """One name for a site root with and without its trailing '/', which no url has."""
    return F.concat(F.lit("root of "), U.page_key(url))


def link_edges(site_pages: DataFrame) -> DataFrame:
    """src_url -> url edges from the current fetch of every url (resolved against its root).

    A site root is a source under two names: its exact url, and ``either_root(url)``, whose
    current fetch is taken over the root with and without its trailing '/'.
    Anchors are read in the scan, so the shuffle that picks each url's current
    fetch carries link arrays, never html.  A current fetch without html has no
    links (an older fetch's links are not used).
    """
    per_fetch = site_pages.select(
        "url", "fetched_at", "page_id",
        F.when(F.col("html").isNotNull(), H.anchor_hrefs(F.col("html"))).alias("hrefs"),
    )
    names = F.when(F.col("url").rlike(START_PAGE_URL), F.array("url", either_root(F.col("url")))).otherwise(F.array("url"))
    named = per_fetch.select(F.explode(names).alias("url"), "fetched_at", "page_id", "hrefs")
    current = latest_rows(named, ["url"], ["fetched_at", "page_id"])
    links = current.filter(F.col("hrefs").isNotNull()).select(
        F.col("url").alias("src_url"), F.explode("hrefs").alias("href")
    )
    return links.select(
        "src_url", U.resolve_link(U.url_root(F.regexp_replace("src_url", "^root of ", "")), F.col("href")).alias("url")
    ).filter(F.col("url").isNotNull())


def site_url_lists(
    sites: DataFrame, sitemaps: DataFrame, site_pages: DataFrame, start_links: DataFrame | None = None
) -> DataFrame:
    """site_id, url, source: sitemap URLs when the site has any, else start-page links.

    One row per site carries both candidates (its sitemap's list and its start
    page's links), so sitemaps are parsed once and the choice and the de-duplication
    are row-local: no shuffle over urls.  The start page's links are read in the
    scan that finds its current fetch, and only root-like page rows reach it.
    A caller that already holds each page's current links (``start_links``:
    url keyed as ``page_key``, hrefs) passes them, and html is not read here.
    """
    bases = site_bases(sites).filter(F.col("base_url").isNotNull()).select("site_id", "base_url")
    declared = sitemap_url_lists(sitemaps).select("site_id", "urls")
    if start_links is None:
        page_hrefs = site_pages.select(
            "url", "fetched_at", "page_id",
            F.when(F.col("html").isNotNull(), H.anchor_hrefs(F.col("html"))).alias("hrefs"),
        )
        start = start_fetches(bases, page_hrefs, ["hrefs"]).select("site_id", "hrefs")
    else:
        # base_url has no path, so it is its own page key.
        start = bases.join(start_links.select(F.col("url").alias("base_url"), "hrefs"), "base_url").select(
            "site_id", "hrefs"
        )
    per_site = bases.join(declared, "site_id", "left").join(start, "site_id", "left")
    base = F.col("base_url")
    # The start page is base_url or base_url + '/', so its site root is base_url.
    links = F.filter(
        F.transform(F.coalesce("hrefs", empty_strings()), lambda h: U.resolve_link(base, h)),
        lambda u: u.isNotNull() & u.startswith(base),
    )
    use_map = F.coalesce(F.size("urls") > 0, F.lit(False))
    listed = per_site.select(
        "site_id",
        F.when(use_map, F.col("urls")).otherwise(F.concat(F.array(base), links)).alias("urls"),
        F.when(use_map, F.lit("sitemap")).otherwise(F.lit("walk")).alias("source"),
    )
    return listed.select("site_id", F.explode(F.array_distinct("urls")).alias("url"), "source")


def pages_to_fetch(sites: DataFrame, sitemaps: DataFrame, site_pages: DataFrame) -> DataFrame:
    """site_id, url, reason: known pages of each site's own host that still need a fetch.

    Known are the base url, the declared or linked urls, and every stored page with
    its links.  ``missing`` pages have no stored fetch; ``failed`` ones last gave no
    status, 429 or a server error.  Urls are compared without fragment, http or
    https, and letter case of the host; the first spelling by code point is given.
    """
    checkpoint_root(sites.sparkSession)
    # One read of html; everything below works on urls and links.
    pages = site_pages.select(
        "page_id", "site_id", "url", "fetched_at", "http_status",
        F.when(F.col("html").isNotNull(), H.anchor_hrefs(F.col("html"))).alias("hrefs"),
    ).checkpoint()
    starts = pages.filter(F.col("url").rlike(START_PAGE_URL)).withColumn("url", U.page_key(F.col("url")))
    start_links = latest_rows(starts.select("url", "fetched_at", "page_id", "hrefs"), ["url"], ["fetched_at", "page_id"])
    bases = site_bases(sites).filter(F.col("host").isNotNull())
    known = (
        bases.select("site_id", F.col("base_url").alias("url"))
        .unionByName(site_url_lists(sites, sitemaps, site_pages, start_links.select("url", "hrefs")).select("site_id", "url"))
        .unionByName(pages.select("site_id", "url"))
        .unionByName(links_of_own_site(pages).select("site_id", "url"))
    )
    per_page = known.select("site_id", U.without_fragment(F.col("url")).alias("url")).distinct()
    per_page = (
        per_page.join(bases.select("site_id", "host"), "site_id")
        .filter(F.lower(U.authority(F.col("url"))) == F.col("host"))
        .groupBy("site_id", U.page_identity(F.col("url")).alias("page")).agg(F.min("url").alias("url"))
    )
    stored = pages.select(U.page_identity(U.without_fragment(F.col("url"))).alias("page"), "fetched_at", "page_id", "http_status")
    current = latest_rows(stored.filter(F.col("page").isNotNull()), ["page"], ["fetched_at", "page_id"])
    status = F.col("http_status")
    reason = F.when(F.col("page_id").isNull(), F.lit("missing")).when(status.isNull() | (status == 429) | (status >= 500), F.lit("failed"))
    return (
        per_page.join(current, "page", "left").select("site_id", "url", reason.alias("reason")).filter(F.col("reason").isNotNull())
    )
