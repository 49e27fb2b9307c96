"""Model replies as answers: read, check, pick the latest per request, find gaps.

A request is (task, request_key).  Replies are read once per row into the JSON
text of the object they hold (``obj``) and its top-level fields; the latest
reply per request is chosen by (attempt, received_at, reply_id) with an
aggregate, so exact duplicate deliveries need no separate pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.functions import replies as R
from leadforge.operators.latest import latest_rows

ORDER = ["attempt", "received_at", "reply_id"]


def json_path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def field_is_string(obj: Column, name: str) -> Column:
    """The object's field ``name`` is a JSON string."""
    v = F.try_variant_get(F.try_parse_json(obj), json_path(name), "variant")
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def read_replies(model_replies: DataFrame, tasks: list[str] | None = None) -> DataFrame:
    """Model reply rows with ``obj`` (object JSON text or null) and ``fields`` map."""
    r = model_replies
    if tasks is not None:
        r = r.filter(F.col("task").isin(tasks))
    r = r.withColumn("obj", R.reply_object(F.col("reply")))
    return r.withColumn("fields", R.object_fields(F.col("obj")))


def latest_answers(model_replies: DataFrame, task: str, valid: str = "task") -> DataFrame:
    """Latest reply per request_key of ``task`` among replies passing ``valid``.

    ``valid``: 'task' (the task's answer rule), 'object' (any object), 'string'
    (the task's field is a JSON string), 'any' (every reply, parsed or not).
    Returns request_key, reply_id, attempt, reply, obj, value (task field text).
    """
    r = read_replies(model_replies, [task])
    if valid == "task":
        r = r.filter(R.task_valid(F.col("task"), F.col("fields")))
    elif valid == "object":
        r = r.filter(F.col("obj").isNotNull())
    elif valid == "string":
        r = r.filter(field_is_string(F.col("obj"), R.TASK_FIELD[task]))
    elif valid != "any":
        raise ValueError(f"unknown validity rule {valid!r}")
    r = r.select(
        "request_key", *ORDER, "reply", "obj",
        (R.task_value(F.col("task"), F.col("fields")) if task in R.TASK_FIELD else F.lit(None).cast("string")).alias("value"),
    )
    return latest_rows(r, ["request_key"], ORDER)


def latest_valid_answers(model_replies: DataFrame, task: str) -> DataFrame:
    """Latest reply per request that passes the task's answer rule."""
    mode = "string" if task in ("best_email", "query") else "task"
    return latest_answers(model_replies, task, mode)


def pending_requests(requests: DataFrame, model_replies: DataFrame) -> DataFrame:
    """Requests (task, request_key) without a valid reply, with the next attempt number."""
    r = read_replies(model_replies, None)
    per_request = r.groupBy("task", "request_key").agg(
        F.max(R.task_valid(F.col("task"), F.col("fields")).cast("int")).alias("answered"),
        F.max("attempt").alias("max_attempt"),
    )
    j = requests.join(per_request, ["task", "request_key"], "left")
    return j.filter(F.coalesce(F.col("answered"), F.lit(0)) == 0).select(
        "task",
        "request_key",
        (F.coalesce(F.col("max_attempt"), F.lit(0)) + 1).cast("int").alias("next_attempt"),
    )
