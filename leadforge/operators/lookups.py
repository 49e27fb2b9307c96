"""Lookups against logged service replies: each a left join from entity to answer.

A reply counts when its body is JSON; per (service, request_key) the latest
counting reply wins (ties: higher reply_id).  The winning reply per key is found
by an aggregate, so a key asked many times is reduced map-side; the entity side
then joins the one-row-per-key answer table, many to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.functions import replies as R
from leadforge.operators.latest import latest_rows


def lookup_text(name: Column, address: Column) -> Column:
    """Name and address, or name and 'Germany' when the address is null or empty."""
    n = F.coalesce(name, F.lit(""))
    return F.when(address.isNotNull() & (address != ""), F.concat(n, F.lit(" "), address)).otherwise(
        F.concat(n, F.lit(" Germany"))
    )


def current_replies(service_replies: DataFrame, service: str | None = None) -> DataFrame:
    """service, request_key, reply_id, body of the winning JSON reply per key."""
    r = service_replies
    if service is not None:
        r = r.filter(F.col("service") == service)
    r = r.filter(R.body_parses(F.col("body"))).select("service", "request_key", "received_at", "reply_id", "body")
    return latest_rows(r, ["service", "request_key"], ["received_at", "reply_id"]).select(
        "service", "request_key", "reply_id", "body"
    )


def place_ids(service_replies: DataFrame) -> DataFrame:
    """request_key -> place_id of the first candidate of an OK find-place reply."""
    fp = current_replies(service_replies, "findplace")
    parsed = F.from_json("body", R.FINDPLACE_SCHEMA)
    return fp.select("request_key", parsed.alias("p")).select(
        "request_key",
        F.when(F.col("p.status") == "OK", F.get(F.col("p.candidates"), 0)["place_id"]).alias("place_id"),
    ).filter(F.col("place_id").isNotNull())


def place_details(service_replies: DataFrame) -> DataFrame:
    """place_id -> details result struct, for replies that hold an object result."""
    det = current_replies(service_replies, "details")
    has_result = F.coalesce(F.trim(F.get_json_object("body", "$.result")).startswith("{"), F.lit(False))
    return det.filter(has_result).select(
        F.col("request_key").alias("place_id"),
        F.from_json("body", R.DETAILS_SCHEMA)["result"].alias("result"),
    )


def two_step_place(keys: DataFrame, key_col: str, service_replies: DataFrame) -> DataFrame:
    """Left-join ``keys`` to place details via find-place then details replies.

    Adds ``result`` (struct or null) and ``hit``.
    """
    ids = place_ids(service_replies).withColumnRenamed("request_key", key_col)
    # Replies meet first, so the keys are shuffled once and no null place id becomes a join key.
    answers = ids.join(place_details(service_replies), "place_id", "left")
    out = keys.join(answers, key_col, "left")
    return out.withColumn("hit", F.col("result").isNotNull())
