"""Requests and replies that arrive as two streams: which requests are answered, and which are overdue.

A watermark join would drop replies that arrive after it.  Here each micro-batch is reduced
and stored once under its batch id, and both sides are joined when the report is read, so
late and repeated deliveries count as if they had come in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.functions import replies as R
from leadforge.operators.answers import read_replies
from leadforge.operators.upsert import read_batches, write_batch
from leadforge.session import scratch_path

ANSWER_DAYS = 30
REPORT = "task string, request_key string, status string, reply_id long, answered_at timestamp"


def _first_asked(rows: DataFrame) -> DataFrame:
    return rows.groupBy("task", "request_key").agg(F.min("asked_at").alias("asked_at"))


def _usable_replies(rows: DataFrame) -> DataFrame:
    """The batch's valid replies, and a row without a task that holds its latest time."""
    valid = read_replies(rows).filter(R.task_valid(F.col("task"), F.col("fields"))).select("task", "request_key", "reply_id", "received_at").distinct()
    latest = rows.agg(F.max("received_at").alias("received_at"))
    return valid.unionByName(latest, allowMissingColumns=True)


def track_requests(requests: DataFrame, replies: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Take in what is new on both streams and report every request that is settled.

    ``requests`` holds task, request_key and asked_at, ``replies`` model reply rows.  A request
    is 'answered' by its earliest valid reply within 30 days, and 'overdue' once both streams
    have passed that time without one.  Open requests have no row.  State is kept in
    ``work_dir``, so a later call goes on where the last one stopped.
    """
    spark = requests.sparkSession
    base = (work_dir or scratch_path(spark, "request-tracker")).rstrip("/")
    states = []
    for name, stream, reduce in (("requests", requests, _first_asked), ("replies", replies, _usable_replies)):
        store = f"{base}/{name}"
        apply = lambda batch, batch_id, store=store, reduce=reduce: write_batch(reduce(batch), store, batch_id)
        query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{base}/{name}-checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()
        states.append(read_batches(spark, store))
    if None in states:
        return spark.createDataFrame([], REPORT)
    asked, received = _first_asked(states[0]), states[1]
    # Null as long as one stream has brought no time: nothing is overdue yet.
    ends = [asked.agg(F.max("asked_at")).first()[0], received.agg(F.max("received_at")).first()[0]]
    passed = None if None in ends else min(ends)
    late = F.col("asked_at") + F.make_dt_interval(F.lit(ANSWER_DAYS))
    in_time = asked.join(received, ["task", "request_key"]).filter(F.col("received_at").between(F.col("asked_at"), late))
    first = in_time.groupBy("task", "request_key").agg(F.min(F.struct("received_at", "reply_id")).alias("first"))
    status = F.when(F.col("first").isNotNull(), "answered").when(late < F.lit(passed).cast("timestamp"), "overdue")
    return asked.join(first, ["task", "request_key"], "left").select(
        "task", "request_key", status.alias("status"), "first.reply_id", F.col("first.received_at").alias("answered_at")
    ).filter("status IS NOT NULL")
