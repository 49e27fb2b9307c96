"""Page ranks of every site: how often a visitor who follows its links comes by each page.

The links of a site are solved in one task.  A site with too many links for that is spread
over the cluster, where a step of all its visitors is a join and an aggregate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.functions._shipping import ship_by_value
from leadforge.session import checkpoint_root

ship_by_value(__name__)

FOLLOWS = 0.85  # how often a visitor follows a link instead of beginning anew
LINKS_PER_TASK = 1_000_000
STEPS_PER_ROUND = 4
ENOUGH_STEPS = 240  # each step leaves at most 0.85 of the error, so this many leave less than rounding does


def _solve(rows: pd.DataFrame) -> pd.DataFrame:
    """Ranks of one site from its pages (``target`` null) and links."""
    pages = rows[rows["target"].isna()]
    links = rows[rows["target"].notna()]
    place = {url: k for k, url in enumerate(pages["url"])}
    source, target = (links[c].map(place).to_numpy(np.int64) for c in ("url", "target"))
    out = np.bincount(source, minlength=len(pages))
    begins = pages["start"].to_numpy(float)
    begins /= begins.sum()
    rank = begins
    for _ in range(ENOUGH_STEPS):
        moved = np.bincount(target, (rank / np.maximum(out, 1))[source], minlength=len(pages)) * FOLLOWS
        before, rank = rank, moved + begins * (1 - moved.sum())
        if np.abs(rank - before).sum() < 1e-15 * len(pages) + 1e-14:
            break
    return pd.DataFrame({"site_id": pages["site_id"], "url": pages["url"], "rank": rank})


def _solve_apart(pages: DataFrame, links: DataFrame) -> DataFrame:
    """The same over the cluster, for sites with very many links."""
    total = pages.groupBy("site_id").agg(F.sum("start").alias("starts"))
    pages = pages.join(total, "site_id").select("site_id", "url", (F.col("start") / F.col("starts")).alias("begins")).checkpoint()
    degree = links.groupBy("site_id", "url").agg(F.count(F.lit(1)).alias("degree"))
    links = links.join(degree, ["site_id", "url"]).checkpoint()
    ranks = pages.withColumn("rank", F.col("begins"))
    for _ in range(ENOUGH_STEPS // STEPS_PER_ROUND):
        before = ranks
        for _ in range(STEPS_PER_ROUND):
            moved = links.join(ranks, ["site_id", "url"]).groupBy("site_id", F.col("target").alias("url")).agg(
                (FOLLOWS * F.sum(F.col("rank") / F.col("degree"))).alias("moved")
            )
            anew = moved.groupBy("site_id").agg((1 - F.sum("moved")).alias("anew"))
            ranks = pages.join(moved, ["site_id", "url"], "left").join(anew, "site_id", "left").select(
                "site_id", "url", "begins", (F.coalesce("moved", F.lit(0.0)) + F.col("begins") * F.coalesce("anew", F.lit(1.0))).alias("rank")
            )
        ranks = ranks.checkpoint()
        change = ranks.join(before.select("site_id", "url", F.col("rank").alias("old")), ["site_id", "url"]).groupBy("site_id").agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("by"))
        if change.filter("by > 1e-12").isEmpty():
            break
    return ranks.select("site_id", "url", "rank")


def page_ranks(pages: DataFrame, links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """site_id, url and rank of ``pages(site_id, url, start)`` by ``links(site_id, url, target)``.

    A visitor begins at one of the site's start pages, or at any page if it has none.  At each
    step they follow one of the page's links or, sometimes and where there is none, begin
    anew.  A rank is the share of steps that ends at the page.  Links are distinct and lead
    to other pages of the site.
    """
    checkpoint_root(pages.sparkSession)
    sites = pages.groupBy("site_id").agg(F.max("start").alias("has_start"), F.count(F.lit(1)).alias("n_pages"))
    many = sites.join(links.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_links")), "site_id", "left")
    sites = many.select("site_id", "has_start", (F.col("n_pages") + F.coalesce("n_links", F.lit(0)) > links_per_task).alias("large")).checkpoint()
    known = pages.join(sites, "site_id").select("site_id", "url", "large", (F.col("start") | ~F.col("has_start")).cast("int").alias("start")).checkpoint()
    linked = links.join(sites.select("site_id", "large"), "site_id").checkpoint()
    rows = known.select("site_id", "url", "start", F.lit(None).cast("string").alias("target"), "large").unionByName(
        linked.select("site_id", "url", F.lit(0).alias("start"), "target", "large")
    )
    small = rows.filter("NOT large").drop("large").groupBy("site_id").applyInPandas(_solve, "site_id long, url string, rank double")
    if sites.filter("large").isEmpty():
        return small
    return small.union(_solve_apart(known.filter("large").drop("large"), linked.filter("large").drop("large")))
