"""Page, link and site queries.  Each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadforge.functions import emails as E
from leadforge.functions import html as H
from leadforge.functions import urls as U
from leadforge.functions.lists import explode_items
from leadforge.operators import pages as P
from leadforge.operators.latest import latest_rows
from leadforge.operators.ranks import page_ranks
from leadforge.operators.sizing import broadcast_if_small
from leadforge.operators.walks import depth_walk
from leadforge.sources.tables import Tables, write_and_read


def emails_strict(spark: SparkSession, root: str) -> DataFrame:
    """Distinct strict-pattern addresses per fetched page, image names excluded."""
    return P.page_emails(Tables(spark, root).site_pages, relaxed=False)


def emails_relaxed(spark: SparkSession, root: str) -> DataFrame:
    """Distinct addresses per page including obfuscated forms, normalized."""
    return P.page_emails(Tables(spark, root).site_pages, relaxed=True)


def site_emails(spark: SparkSession, root: str) -> DataFrame:
    """Per site: sorted union of relaxed e-mails over its current pages, text form, pages used."""
    t = Tables(spark, root)
    return P.site_email_lists(t.sites, t.site_pages, relaxed=True)


def page_links(spark: SparkSession, root: str) -> DataFrame:
    """Every anchor href per page, numbered in text order."""
    return P.page_links(Tables(spark, root).site_pages)


def site_base(spark: SparkSession, root: str) -> DataFrame:
    """Base URL and lower-case host of each site's website value."""
    return P.site_bases(Tables(spark, root).sites)


def site_links(spark: SparkSession, root: str) -> DataFrame:
    """Links resolved against the page's site root, kept when on the same authority."""
    return P.site_links(Tables(spark, root).site_pages)


def contact_links(spark: SparkSession, root: str) -> DataFrame:
    """Same-site links whose href looks like a contact or about page."""
    return P.site_links(Tables(spark, root).site_pages, contact_only=True)


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of each page cut to its first 1000 words, with the full word count."""
    return P.page_visible_text(Tables(spark, root).site_pages, max_words=1000)


def truncate_text(spark: SparkSession, root: str) -> DataFrame:
    """Visible text cut to 10,000 characters with '...' marking a cut."""
    return P.page_truncated_text(Tables(spark, root).site_pages, max_chars=10_000)


def sitemap_urls(spark: SparkSession, root: str) -> DataFrame:
    """URLs each sitemap declares (empty for malformed XML)."""
    return P.sitemap_url_lists(Tables(spark, root).sitemaps)


def site_urls(spark: SparkSession, root: str) -> DataFrame:
    """Per site: sitemap URLs, else the base URL and its start page's links under it."""
    t = Tables(spark, root)
    return P.site_url_lists(t.sites, t.sitemaps, t.site_pages)


def crawl_depth(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct URL within two link steps of each site's base URL."""
    t = Tables(spark, root)
    return depth_walk(t.sites, t.site_pages, max_depth=2)


def site_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per site: page rows, distinct urls, urls whose current fetch is ok, distinct e-mails.

    Pages are scanned once: a single aggregate per (site, url) yields the row count,
    the current fetch's status and the addresses of the latest fetch with html.
    """
    t = Tables(spark, root)
    has_html = F.col("html").isNotNull()
    pages = t.site_pages.select(
        "site_id", "url",
        F.struct("fetched_at", "page_id", ((F.col("http_status") == 200) & has_html).alias("ok")).alias("cur"),
        F.when(has_html, F.struct("fetched_at", "page_id", E.relaxed_emails(F.col("html")).alias("emails"))).alias("mail"),
    )
    per_url = pages.groupBy("site_id", "url").agg(
        F.count(F.lit(1)).alias("rows"), F.max("cur").alias("cur"), F.max("mail").alias("mail")
    )
    # One row per (url, address), or one empty row for a url without addresses;
    # url-level numbers are read on the url's first row.  The exact distinct
    # count is planned with a first shuffle on (site, address), which spreads a
    # site holding a large share of the pages over many tasks.
    rows = per_url.select(
        "site_id", "rows", F.coalesce(F.col("cur.ok"), F.lit(False)).cast("long").alias("ok"),
        F.posexplode_outer("mail.emails").alias("pos", "email"),
    )
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    counts = rows.groupBy("site_id").agg(
        F.sum(F.when(first, F.col("rows"))).alias("fetch_rows"),
        F.count(F.when(first, F.lit(1))).alias("urls"),
        F.sum(F.when(first, F.col("ok"))).alias("ok_pages"),
        F.count_distinct("email").alias("emails"),
    )
    out = t.sites.select("site_id").join(counts, "site_id", "left")
    return out.select(
        "site_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["fetch_rows", "urls", "ok_pages", "emails"]],
    )


def page_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each site's start page among the stored fetches: ok, failed or missing."""
    t = Tables(spark, root)
    bases = P.site_bases(t.sites)
    pages = t.site_pages.select(
        "url", "fetched_at", "page_id", "http_status",
        F.col("html").isNotNull().alias("has_html"), F.length("html").cast("bigint").alias("n_chars"),
    )
    start = P.start_fetches(bases, pages, ["http_status", "has_html", "n_chars"])
    joined = bases.select("site_id").join(start, "site_id", "left")
    status = (
        F.when(F.col("page_id").isNull(), F.lit("missing"))
        .when(~F.col("has_html") | F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("failed"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "site_id",
        status.alias("status"),
        F.when(status == "ok", F.col("page_id")).alias("page_id"),
        F.when(status == "ok", F.col("n_chars")).alias("n_chars"),
    )


def site_email_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct addresses per e-mail domain (HyperLogLog sketches), exact page counts.

    A page gives one item per address and one, without address, per domain.  One
    aggregate over the items sketches the addresses and counts the others, so a
    domain reaches the shuffle as one small sketch per map task.
    """
    found = P.page_emails(Tables(spark, root).site_pages, relaxed=True)

    def items(emails):
        addresses = F.transform(emails, lambda e: F.struct(E.email_domain(e).alias("domain"), e.alias("email")))
        domains = F.array_distinct(F.transform(emails, E.email_domain))
        return F.concat(addresses, F.transform(domains, lambda d: F.struct(d.alias("domain"), F.lit(None).cast("string").alias("email"))))

    # The one-element array names the page's addresses, so they are read from html once.
    listed = F.flatten(F.transform(F.array("emails"), items))
    return explode_items(found, ["page_id"], listed, "item").groupBy("item.domain").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("item.email", HLL_LG_K)).cast("bigint").alias("distinct_emails"),
        F.count(F.when(F.col("item.email").isNull(), F.lit(1))).alias("pages"),
    )


def site_email_history(spark: SparkSession, root: str) -> DataFrame:
    """When each address was first and last seen on a site, on how many urls, and whether it is still there.

    html is read once.  Fetches without an address keep a row without one, so the
    latest fetch of a url is known from the same reduced rows.
    """
    found = P.fetched(Tables(spark, root).site_pages).select(
        "site_id", "url", "fetched_at", "page_id", F.explode_outer(E.relaxed_emails(F.col("html"))).alias("email")
    )
    per_url = found.groupBy("site_id", "url", "email").agg(
        F.min("fetched_at").alias("first"), F.max(F.struct("fetched_at", "page_id")).alias("last")
    )
    latest = F.max("last").over(Window.partitionBy("site_id", "url"))
    seen = per_url.withColumn("current", F.col("last") == latest).filter(F.col("email").isNotNull())
    return seen.groupBy("site_id", "email").agg(
        F.min("first").alias("first_seen"),
        F.max("last.fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_urls"),
        F.max("current").alias("still_there"),
    )


def site_page_rank(spark: SparkSession, root: str) -> DataFrame:
    """How often a visitor of each site comes by each of its pages when following its links."""
    usable = (F.col("http_status") == 200) & F.col("html").isNotNull()
    # Links are read in the scan; html is not shuffled.
    fetches = Tables(spark, root).site_pages.select(
        "site_id", "page_id", "fetched_at", F.col("url").alias("page_url"), U.without_fragment(F.col("url")).alias("url"),
        usable.alias("usable"), F.when(usable, H.anchor_hrefs(F.col("html"))).alias("hrefs"),
    )
    pages = latest_rows(fetches, ["site_id", "url"], ["fetched_at", "page_id"]).filter("usable").checkpoint()
    links = P.links_of_own_site(pages.select("page_id", "site_id", F.col("page_url").alias("url"), "hrefs"))
    targets = links.select("page_id", "site_id", U.without_fragment(F.col("url")).alias("target")).distinct()
    known = pages.select("site_id", F.col("url").alias("target"))
    edges = targets.join(known, ["site_id", "target"]).join(pages.select("page_id", "url"), "page_id").filter("url <> target")
    starts = F.col("url").rlike(r"^[^:/?#]+://[^/?#]*/$")
    return page_ranks(pages.select("site_id", "url", starts.alias("start")), edges.select("site_id", "url", "target"))


LEAST_PAGES, ONE_IN = 3, 10  # a passage recurs if it stands on so many pages of its site, and on one in ten


def page_own_text(spark: SparkSession, root: str) -> DataFrame:
    """Each page's text without menus, footers and other passages that recur over its site.

    Recurring passages with an address in them stay, since footers hold the contact.
    """
    fetched = P.fetched(Tables(spark, root).site_pages)
    current = latest_rows(fetched.select("site_id", "url", "fetched_at", "page_id"), ["site_id", "url"], ["fetched_at", "page_id"])
    texts = fetched.select("site_id", "page_id", H.passages(F.col("html")).alias("passages"))
    pages = texts.join(broadcast_if_small(current.select("page_id")), "page_id", "left_semi").checkpoint()
    # Passages meet as pairs of hashes, counted map-side; their text is not shuffled.
    marks = lambda column: F.transform(column, lambda p: F.struct(F.xxhash64(p).alias("a"), F.xxhash64(p, F.lit(1)).alias("b")))
    held = explode_items(pages, ["site_id"], F.array_distinct(marks("passages")), "mark").groupBy("site_id", "mark").agg(F.count(F.lit(1)).alias("n"))
    sizes = pages.groupBy("site_id").agg(F.count(F.lit(1)).alias("pages"))
    often = held.join(sizes, "site_id").filter((F.col("n") >= LEAST_PAGES) & (ONE_IN * F.col("n") >= F.col("pages")))
    # Each stands on a tenth of the pages, so a site has at most ten times as many as a page has passages.
    recurring = often.groupBy("site_id").agg(F.collect_set("mark").alias("recurring"))
    marked = pages.join(recurring, "site_id", "left").withColumn("marks", marks("passages"))
    own = F.filter("passages", lambda p, k: ~F.coalesce(F.array_contains("recurring", F.get("marks", k)), F.lit(False)) | (F.size(E.relaxed_emails(p)) > 0))
    return marked.select("page_id", "passages", own.alias("own")).select(
        "page_id", F.array_join("own", " ").alias("text"), (F.size("passages") - F.size("own")).cast("long").alias("n_dropped")
    )


def page_fetch_list(spark: SparkSession, root: str) -> DataFrame:
    """The next fetch round's input: known pages of each site without a stored fetch, or whose last one failed."""
    t = Tables(spark, root)
    return write_and_read(P.pages_to_fetch(t.sites, t.sitemaps, t.site_pages), "page-fetch-list")


# log2 of the sketch's bucket count: about 1.6% relative standard error, exact
# for small sets (a sketch holds a short list until it fills).
HLL_LG_K = 12


# Reference SQL (DuckDB, tables as views under their names) for results SQL can state.

_BASE_SQL = """
WITH w AS (
  SELECT site_id, website,
         CASE WHEN strpos(trim(website), '://') > 0 THEN trim(website) ELSE 'https://' || trim(website) END AS t
  FROM sites),
p AS (
  SELECT site_id, website,
         regexp_extract(t, '^([^:/?#\\s]+)://([^/?#]*)', 1) AS scheme,
         regexp_extract(t, '^([^:/?#\\s]+)://([^/?#]*)', 2) AS auth
  FROM w)
SELECT site_id,
       CASE WHEN website IS NOT NULL AND trim(website) <> '' AND auth <> '' THEN scheme || '://' || auth END AS base_url,
       CASE WHEN website IS NOT NULL AND trim(website) <> '' AND auth <> '' THEN lower(auth) END AS host
FROM p
"""

SITE_BASE_SQL = _BASE_SQL

PAGE_LOOKUP_SQL = f"""
WITH b AS ({_BASE_SQL}),
c AS (
  SELECT b.site_id, p.page_id, p.http_status, p.html,
         row_number() OVER (PARTITION BY b.site_id ORDER BY p.fetched_at DESC, p.page_id DESC) AS rn
  FROM b JOIN site_pages p ON p.url = b.base_url OR p.url = b.base_url || '/'
  WHERE b.base_url IS NOT NULL),
s AS (
  SELECT b.site_id, c.page_id, c.http_status, c.html,
         CASE WHEN c.page_id IS NULL THEN 'missing'
              WHEN c.html IS NULL OR c.http_status IS NULL OR c.http_status <> 200 THEN 'failed'
              ELSE 'ok' END AS status
  FROM b LEFT JOIN (SELECT * FROM c WHERE rn = 1) c USING (site_id))
SELECT site_id, status,
       CASE WHEN status = 'ok' THEN page_id END AS page_id,
       CASE WHEN status = 'ok' THEN length(html)::BIGINT END AS n_chars
FROM s
"""
