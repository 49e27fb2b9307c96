"""Prompts for what still has to be asked: per web site, and for every pending request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.functions import html as H
from leadforge.operators import pages as P
from leadforge.operators.latest import latest_rows
from leadforge.operators.packing import bounded_batches
from leadforge.plans import prompts as PR
from leadforge.plans.leads import email_list_text
from leadforge.plans.replies import retry_pending_requests
from leadforge.plans.research import search_topk
from leadforge.sources.tables import Tables, write_and_read

SITE_TEXT_CHARS = 10_000
BATCH_CHARS = 100_000  # input characters that a model takes at once


def _lines(*parts: tuple[str, str]) -> Column:
    """Lines 'name: value', values as stored and null as empty text."""
    return F.concat_ws("\n", *[F.concat(F.lit(f"{name}: "), F.coalesce(F.col(c).cast("string"), F.lit(""))) for name, c in parts])


def _prompts(inputs: DataFrame) -> DataFrame:
    """``inputs`` (task, input, ...) with the task's instructions around each input; null stays null."""
    prompt = None
    for task, text in PR.TASK_PROMPTS.items():
        filled = PR.fill(text, input=F.col("input"))
        prompt = F.when(F.col("task") == task, filled) if prompt is None else prompt.when(F.col("task") == task, filled)
    return inputs.withColumn("prompt", F.when(F.col("input").isNotNull(), prompt))


def site_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Per site: a prompt for its facts from the start page's text, one for team pages from its url list."""
    t = Tables(spark, root)
    start = t.site_pages.filter(
        (F.col("http_status") == 200) & F.col("html").isNotNull() & F.col("url").rlike(P.START_PAGE_URL)
    )
    # Only the winning page's id is shuffled with its site; its text follows by that id.
    chosen = latest_rows(start.select("site_id", "fetched_at", "page_id"), ["site_id"], ["fetched_at", "page_id"])
    text = P.page_truncated_text(start, SITE_TEXT_CHARS).select("page_id", F.col("text").alias("input"))
    facts = chosen.select("site_id", "page_id").join(text, "page_id").select("site_id", F.lit("site_facts").alias("task"), "input")
    urls = P.site_url_lists(t.sites, t.sitemaps, t.site_pages).groupBy("site_id").agg(F.array_sort(F.collect_set("url")).alias("urls"))
    teams = urls.select("site_id", F.lit("team_pages").alias("task"), F.array_join("urls", "\n").alias("input"))
    known = t.sites.select("site_id").distinct()
    return _prompts(facts.unionByName(teams).join(known, "site_id", "left_semi"))


def next_round_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The next round's request table: a prompt for every request without a valid reply, with its attempt number."""
    t = Tables(spark, root)
    places = t.locations.groupBy(F.col("LocationID").alias("request_key")).agg(F.min("FullPostalAddress").alias("address"))
    leads = t.hotel_leads.join(email_list_text(spark, root), "lead_id").withColumn("request_key", F.col("lead_id").cast("string"))
    firms = t.companies.withColumn("request_key", F.col("company_id").cast("string"))
    about = _lines(("Company Name", "CompanyName"), ("Description", "CompanyDescription"))
    hits = search_topk(spark, root).groupBy("company_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "url", F.coalesce("text", F.lit("")).alias("text")))).alias("hits")
    )  # at most five per company
    hit_lines = F.transform(F.coalesce("hits", F.array()), lambda h: F.concat(F.coalesce(h["url"], F.lit("")), F.lit("\n"), h["text"]))
    inputs = [
        places.select(F.lit("region").alias("task"), "request_key", _lines(("FullPostalAddress", "address")).alias("input")),
        places.select(F.lit("facility").alias("task"), "request_key", _lines(("Address", "address")).alias("input")),
        leads.select(
            F.lit("best_email").alias("task"), "request_key",
            _lines(("Hotel Name", "HotelName"), ("Email(s)", "email_text"), ("Website", "website"), ("Address", "formatted_address")).alias("input"),
        ),
        firms.select(F.lit("query").alias("task"), "request_key", about.alias("input")),
        firms.join(hits, "company_id", "left").select(
            F.lit("company_answer").alias("task"), "request_key", F.concat_ws("\n", about, hit_lines).alias("input")
        ),
        site_prompts(spark, root).select("task", F.col("site_id").cast("string").alias("request_key"), "input"),
    ]
    known = inputs[0]
    for more in inputs[1:]:
        known = known.unionByName(more)
    pending = retry_pending_requests(spark, root).select("task", "request_key", F.col("next_attempt").cast("int").alias("attempt"))
    asked = _prompts(pending.join(known, ["task", "request_key"], "left"))
    return write_and_read(asked.select("task", "request_key", "attempt", "input", "prompt"), "next-round-prompts")


def next_round_batches(spark: SparkSession, root: str) -> DataFrame:
    """The next round's requests in batches of bounded input length, written as request files."""
    asked = next_round_prompts(spark, root).filter(F.col("input").isNotNull())
    sized = asked.select("task", "request_key", F.length("input").cast("long").alias("chars"))
    packed = bounded_batches(sized, "task", "request_key", "chars", BATCH_CHARS).withColumnRenamed("batch_length", "batch_chars")
    files = write_and_read(asked.join(packed.drop("chars"), ["task", "request_key"]), "request-batches")
    return files.select("task", "request_key", "batch", "pos", "batch_chars")
