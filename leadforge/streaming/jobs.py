"""Incremental jobs on Structured Streaming.

* ``lead_stream_enrich``: leads arrive as files; each micro-batch is enriched
  by a stream-static join against the resolved place replies and appended to a
  Parquet file sink.  The sink's commit log and the checkpoint make every lead
  land exactly once across stops and restarts.
* ``reply_status_stream`` and ``page_stream_site_emails``: each micro-batch is
  reduced per key and stored under its batch id (``foreachBatch``), and the stored
  batches are merged when read.  A replayed batch counts once, and late rows never replace newer ones.

Each job runs with ``trigger(availableNow=True)`` and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.functions import emails as E
from leadforge.functions import replies as R
from leadforge.operators import lookups as L
from leadforge.operators.bucketing import release, write_bucketed
from leadforge.operators.latest import latest_rows
from leadforge.operators.upsert import read_batches, write_batch
from leadforge.session import scratch_path
from leadforge.sources.tables import read_stream, read_table


def _paths(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    base = work_dir.rstrip("/") if work_dir else scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


# ---- lead enrichment ---------------------------------------------------------------

def place_answers(service_replies: DataFrame) -> DataFrame:
    """lookup -> place name, website, formatted_address for lookups that hit (static side)."""
    ids = L.place_ids(service_replies).withColumnRenamed("request_key", "lookup")
    details = L.place_details(service_replies)
    return ids.join(details, "place_id").select(
        "lookup",
        F.col("result")["name"].alias("p_name"),
        F.col("result")["website"].alias("p_website"),
        F.col("result")["formatted_address"].alias("p_address"),
        F.lit(True).alias("p_hit"),
    )


def enrich_leads(leads: DataFrame, answers: DataFrame) -> DataFrame:
    j = leads.withColumn("lookup", L.lookup_text(F.col("HotelName"), F.col("address"))).join(
        answers, "lookup", "left"
    )
    hit = F.coalesce(F.col("p_hit"), F.lit(False))
    return j.select(
        "lead_id",
        "HotelName",
        F.when(hit, F.col("p_name")).alias("name"),
        F.when(hit, F.col("p_website")).otherwise(F.col("website")).alias("website"),
        F.when(hit, F.col("p_address")).otherwise(F.col("formatted_address")).alias("formatted_address"),
        hit.alias("hit"),
    )


def run_lead_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Run the incremental lead enrichment until the available input is done; return its output."""
    out, ckpt = _paths(spark, "lead-stream", work_dir)
    # The answers are computed once, not per micro-batch, and stored bucketed on
    # the lookup text, so each batch's join shuffles only the batch's leads.
    answers, answers_table = write_bucketed(
        place_answers(read_table(spark, root, "service_replies")), "lookup", "leadforge_stream_answers"
    )
    stream = enrich_leads(read_stream(spark, root, "hotel_leads"), answers)
    q = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", ckpt)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out)
    )
    try:
        q.awaitTermination()
    finally:
        release(spark, answers_table)
    return spark.read.parquet(out)


def lead_stream_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Place enrichment of leads read as a stream; every lead written once."""
    return run_lead_stream(spark, root)


# ---- reply log tally ---------------------------------------------------------------

def _reply_rows(batch: DataFrame) -> DataFrame:
    obj = R.reply_object(F.col("reply"))
    return batch.select(
        "task", "request_key", "reply_id", obj.isNotNull().cast("int").alias("valid"), F.lit(1).cast("bigint").alias("n")
    )


def merge_reply_tally(rows: DataFrame) -> DataFrame:
    return rows.groupBy("task", "request_key", "reply_id").agg(
        F.sum("n").alias("n"), F.max("valid").alias("valid")
    )


def tally_from_state(state: DataFrame) -> DataFrame:
    per_request = state.groupBy("task", "request_key").agg(
        F.count(F.lit(1)).alias("replies"), F.sum("n").alias("rows"), F.max("valid").alias("answered")
    )
    out = per_request.groupBy("task").agg(
        F.sum("replies").cast("bigint").alias("replies"),
        (F.sum("rows") - F.sum("replies")).cast("bigint").alias("duplicate_rows"),
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.sum("answered").cast("bigint").alias("answered"),
    )
    return out.withColumn("open", (F.col("requests") - F.col("answered")).cast("bigint"))


def run_reply_status_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Tally the reply log as it streams in; return the per-task tally over all of it."""
    out, ckpt = _paths(spark, "reply-status", work_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(merge_reply_tally(_reply_rows(batch)), out, batch_id)

    q = (
        read_stream(spark, root, "model_replies").writeStream.foreachBatch(apply)
        .option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    state = read_batches(spark, out)
    if state is None:
        return spark.createDataFrame(
            [], "task string, replies bigint, duplicate_rows bigint, requests bigint, answered bigint, open bigint"
        )
    return tally_from_state(merge_reply_tally(state))


def reply_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-task tally of the reply log read as a stream."""
    return run_reply_status_stream(spark, root)


# ---- site e-mails from streamed pages -------------------------------------------------

def _page_rows(batch: DataFrame) -> DataFrame:
    mails = F.when(F.col("html").isNotNull(), E.relaxed_emails(F.col("html"))).otherwise(F.array().cast("array<string>"))
    return batch.select("url", "site_id", "fetched_at", "page_id", mails.alias("emails"))


def merge_pages(rows: DataFrame) -> DataFrame:
    return latest_rows(rows, ["url"], ["fetched_at", "page_id"])


def site_emails_from_state(state: DataFrame) -> DataFrame:
    n_urls = state.groupBy("site_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_urls"))
    mails = (
        state.select("site_id", F.explode("emails").alias("email")).distinct()
        .groupBy("site_id").agg(F.array_sort(F.collect_list("email")).alias("emails"))
    )
    return n_urls.join(mails, "site_id", "left").select(
        "site_id", F.coalesce("emails", F.array().cast("array<string>")).alias("emails"), "n_urls"
    )


def run_page_stream_site_emails(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Keep each site's e-mail list current as pages stream in; return the final lists."""
    out, ckpt = _paths(spark, "page-emails", work_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(merge_pages(_page_rows(batch)), out, batch_id)

    q = (
        read_stream(spark, root, "site_pages").writeStream.foreachBatch(apply)
        .option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    state = read_batches(spark, out)
    if state is None:
        return spark.createDataFrame([], "site_id bigint, emails array<string>, n_urls bigint")
    return site_emails_from_state(merge_pages(state))


def page_stream_site_emails(spark: SparkSession, root: str) -> DataFrame:
    """Each site's harvested e-mails over pages read as a stream (latest fetch per url)."""
    return run_page_stream_site_emails(spark, root)
