"""Site walks over stored pages, as rounds of joins.

Each round joins the frontier to the link edges of current fetches and removes
what was seen; the only driver-side loop is over rounds.  The page facts and
link edges, which grow with the whole page table, are written once as tables
bucketed on their join keys, so a round shuffles only its own frontier.  Each
round's state is a reliable checkpoint, which keeps lineage short and lets a
lost executor cost one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from leadforge.functions import emails as E
from leadforge.functions import html as H
from leadforge.functions import urls as U
from leadforge.functions.lists import explode_items
from leadforge.functions.urls import page_key
from leadforge.operators.bucketing import release, write_bucketed
from leadforge.operators.latest import latest_rows
from leadforge.operators.pages import either_root, is_contact_href, link_edges, site_bases
from leadforge.session import checkpoint_root


def depth_walk(sites: DataFrame, site_pages: DataFrame, max_depth: int = 2) -> DataFrame:
    """site_id, url, depth of every url reached from the base URL within ``max_depth`` steps.

    Links are followed when they start with the site's base URL as text.  The base URL
    and the same with a trailing '/' share one current fetch, but are urls of their own.  The
    link edges are read from html once and stored bucketed on their source url,
    so no step shuffles them; each step is checkpointed, so later steps read
    earlier ones instead of recomputing them.
    """
    spark = sites.sparkSession
    checkpoint_root(spark)
    bases = site_bases(sites).filter(F.col("base_url").isNotNull()).select("site_id", "base_url")
    edges, edges_name = write_bucketed(link_edges(site_pages), "src_url", "leadforge_depth_edges")
    frontier = bases.select("site_id", "base_url", F.col("base_url").alias("url"), F.lit(0).alias("depth"))
    seen = frontier
    is_base = F.col("url").isin(F.col("base_url"), F.concat("base_url", F.lit("/")))
    source = F.when(is_base, either_root(F.col("url"))).otherwise(F.col("url"))
    for depth in range(1, max_depth + 1):
        step = (
            frontier.select("site_id", "base_url", source.alias("src_url"))
            .join(edges, "src_url")
            .filter(F.col("url").startswith(F.col("base_url")))
            .select("site_id", "base_url", "url")
            .distinct()
            .join(seen.select("site_id", "url"), ["site_id", "url"], "left_anti")
            .withColumn("depth", F.lit(depth))
            .checkpoint()
        )
        seen = seen.unionByName(step)
        frontier = step
    release(spark, edges_name)
    return seen.select("site_id", "url", F.col("depth").cast("int").alias("depth"))


def walk_facts(site_pages: DataFrame) -> tuple[DataFrame, str]:
    """url (walk key), ok, emails, hrefs of each page's current fetch, bucketed on url.

    ``ok`` marks a fetch that gave a page; an error page (status outside 2xx) did not.

    html is read once: e-mails and anchors come out of the same scan, and only
    those arrays reach the shuffle that picks each page's current fetch.  Page
    facts and link edges of a walk are both cut from this table.  It is stored
    bucketed on url, so the join of each round shuffles only the round's own
    urls, never the table.  Returns the table and its catalog name, which the
    caller releases (``bucketing.release``) when the walk is done.
    """
    has_html = F.col("html").isNotNull()
    fetched = has_html & F.coalesce(F.col("http_status").between(200, 299), F.lit(True))
    per_fetch = site_pages.select(
        page_key(F.col("url")).alias("url"), "fetched_at", "page_id",
        fetched.alias("ok"),
        F.when(has_html, E.relaxed_emails(F.col("html"))).alias("emails"),
        F.when(has_html, H.anchor_hrefs(F.col("html"))).alias("hrefs"),
    )
    current = latest_rows(per_fetch, ["url"], ["fetched_at", "page_id"]).select("url", "ok", "emails", "hrefs")
    return write_bucketed(current, "url", "leadforge_walk_facts")


def budget_walk(
    seeds: DataFrame,
    site_pages: DataFrame,
    budget: int = 10,
    budget_mode: str = "tried",
    facts: DataFrame | None = None,
) -> DataFrame:
    """Priority walk with a page budget per site, harvesting relaxed-form e-mails.

    ``seeds``: site_id, base_url, url, seed_rank (lower first).  Each round takes,
    per site, queued urls in the order (seeds, contact pages, depth, url) until the
    budget is spent; pages that were fetched add their links to the queue.  A link is
    followed when its host is the site's own, and is a contact page when the href as
    written says so.  With ``budget_mode='tried'`` every attempted url costs one page;
    with ``'visited'`` only pages that were fetched do, so dead links cost nothing.

    No url is dropped from the queue.  A round either spends budget or empties the
    queue, so a site is done after at most ``budget`` rounds that found pages.

    ``facts`` is the table of ``walk_facts``, when the caller has made it already
    (the caller then releases it).

    Returns site_id, url, round, depth, ok, emails for every attempted url.
    """
    if budget_mode not in ("tried", "visited"):
        raise ValueError("budget_mode must be 'tried' or 'visited'")
    spark = seeds.sparkSession
    checkpoint_root(spark)
    own_facts = None
    if facts is None:
        facts, own_facts = walk_facts(site_pages)
    page_facts = facts.select("url", "ok", "emails")
    links = explode_items(facts.filter("ok"), ["url"], F.col("hrefs"), "href")
    target = U.resolve_link(U.url_root(F.col("url")), F.col("href"))
    edges, edges_name = write_bucketed(
        links.select(F.col("url").alias("src_url"), page_key(target).alias("url"), is_contact_href(F.col("href")).alias("contact"))
        .filter(F.col("url").isNotNull())
        .groupBy("src_url", "url")
        .agg(F.max("contact").alias("contact")),
        "src_url",
        "leadforge_walk_edges",
    )
    # Every queued row carries its site's spent budget, so no round re-counts
    # the visited pages or joins a count back.
    queue = seeds.select(
        "site_id", "base_url", page_key(F.col("url")).alias("url"), F.lit(0).alias("depth"),
        F.col("seed_rank").cast("int").alias("seed_rank"), F.lit(False).alias("contact"),
    ).groupBy("site_id", "url").agg(
        *[F.min(c).alias(c) for c in ("base_url", "depth", "seed_rank", "contact")]
    ).withColumn("spent", F.lit(0))
    columns = ["site_id", "base_url", "url", "depth", "seed_rank", "contact", "spent"]
    visited = None
    order = [F.col("seed_rank").asc_nulls_last(), F.col("contact").desc(), "depth", "url"]
    empty = F.array().cast("array<string>")
    rnd = 0
    while True:
        rnd += 1
        site = Window.partitionBy("site_id")
        ok = F.coalesce(F.col("ok"), F.lit(False))
        cost = (ok if budget_mode == "visited" else F.lit(True)).cast("int")
        ahead = F.coalesce(F.sum("cost").over(site.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        ranked = queue.join(page_facts, "url", "left").withColumn("cost", cost).withColumn("ahead", ahead)
        is_taken = F.col("ahead") < F.lit(budget) - F.col("spent")
        used = F.sum(F.when(is_taken, F.col("cost")).otherwise(0)).over(site)
        # One reliable checkpoint per round holds both the visited and the waiting urls.
        state = ranked.select(
            "site_id", "base_url", "url", "depth", "seed_rank", "contact",
            is_taken.alias("taken"),
            (is_taken & ok).alias("ok"),
            F.when(is_taken & ok, F.coalesce(F.col("emails"), empty)).otherwise(empty).alias("emails"),
            (F.col("spent") + used).cast("int").alias("spent"),
            F.lit(rnd).alias("round"),
        ).checkpoint()
        take = state.filter("taken")
        if take.isEmpty():
            break
        visited = take if visited is None else visited.unionByName(take)
        new_links = (
            take.filter("ok")
            .select("site_id", "base_url", F.col("url").alias("src_url"), F.col("depth").alias("from_depth"), "spent")
            .join(edges, "src_url")
            .filter(F.lower(U.authority(F.col("url"))) == F.lower(U.authority(F.col("base_url"))))
            .select(
                "site_id", "base_url", "url", (F.col("from_depth") + 1).alias("depth"),
                F.lit(None).cast("int").alias("seed_rank"), "contact", "spent",
            )
        )
        # Sites without budget are done; their waiting urls need no further round.
        waiting = state.filter(~F.col("taken")).select(*columns).unionByName(new_links).filter(F.col("spent") < budget)
        queue = (
            waiting.join(visited.select("site_id", "url"), ["site_id", "url"], "left_anti")
            .groupBy("site_id", "url")
            .agg(
                F.min("base_url").alias("base_url"), F.min("depth").alias("depth"), F.min("seed_rank").alias("seed_rank"),
                F.max("contact").alias("contact"), F.max("spent").alias("spent"),
            )
        )
    # Every round's state is checkpointed, so the result no longer reads the tables.
    release(spark, edges_name)
    if own_facts is not None:
        release(spark, own_facts)
    if visited is None:
        return seeds.sparkSession.createDataFrame(
            [], "site_id bigint, url string, round int, depth int, ok boolean, emails array<string>"
        )
    return visited.select("site_id", "url", "round", F.col("depth").cast("int").alias("depth"), "ok", "emails")
