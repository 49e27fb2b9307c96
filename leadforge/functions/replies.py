"""Reading logged replies: language-model replies and lookup-service bodies.

Model replies come as JSON, as Python literals (single quotes, ``None``), wrapped
in a one-element list, followed by a stray comma, or as a fenced block after
prose.  ``reply_object`` turns each into the JSON text of the object it holds, or
null.  It is the one Python step of reply handling (``json`` then
``ast.literal_eval``, in an Arrow-batched pandas UDF, run once per reply row);
field reads, label checks and all joins and ranking are JVM expressions.
"""

from __future__ import annotations

import ast
import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge.functions._shipping import ship_by_value

ship_by_value(__name__)

# Allowed labels of the classing tasks, as the prompts list them.
REGION_LABELS_7 = [
    "United States",
    "North America",
    "Central America",
    "South America",
    "EMEA",
    "APAC",
    "Virtual",
]
REGION_LABELS_5 = ["North America", "Central America", "South America", "EMEA", "APAC"]
FACILITY_LABELS = [
    "Retail Store",
    "Office",
    "Warehouse",
    "Manufacturing Facility",
    "Distribution Center",
    "Other",
]

# The answer field each model task returns.
TASK_FIELD = {
    "region": "classification",
    "facility": "category",
    "best_email": "best_email",
    "site_facts": "email",
    "team_pages": "team_pages",
    "query": "query",
    "company_answer": "Company Name",
}

_FENCE = re.compile(r"```(.*?)(?:```|\Z)", re.S)
_LANG_TAG = re.compile(r"\A[A-Za-z][\w+-]*[ \t]*\r?\n")
_FAIL = object()


def _jsonable(value):
    if isinstance(value, dict):
        return {str(k) if not isinstance(k, str) else k: _jsonable(v) for k, v in value.items()}
    if isinstance(value, (list, tuple, set, frozenset)):
        return [_jsonable(v) for v in value]
    if value is None or isinstance(value, (str, bool, int)):
        return value
    if isinstance(value, float):
        return value if value == value and value not in (float("inf"), float("-inf")) else str(value)
    return str(value)


def reply_text_to_object(text):
    """The object a reply holds, as JSON text, or None (plain Python; used by the UDF)."""
    if text is None:
        return None
    t = text.strip()
    if "```" in t:
        m = _FENCE.search(t)
        inner = m.group(1) if m else ""
        t = _LANG_TAG.sub("", inner, count=1).strip()
    if t.endswith(","):
        t = t[:-1].strip()
    value = _FAIL
    try:
        value = json.loads(t)
    except (ValueError, RecursionError):
        try:
            value = ast.literal_eval(t)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            value = _FAIL
    if isinstance(value, (list, tuple)) and len(value) == 1:
        value = value[0]
    if not isinstance(value, dict):
        return None
    # A reply cut inside an escaped pair leaves half a character, which no text column can hold.
    return json.dumps(_jsonable(value), ensure_ascii=False).encode("utf-8", "replace").decode()


@F.pandas_udf(T.StringType())
def reply_object(replies: pd.Series) -> pd.Series:
    """JSON text of the object held by each model reply, null when there is none."""
    return replies.map(reply_text_to_object)


def object_fields(obj_json: Column) -> Column:
    """Top-level fields of an object's JSON text as map<string,string>.

    Strings come back as given; other values (numbers, lists, objects) as JSON text.
    """
    return F.from_json(obj_json, "map<string,string>")


def is_label(value: Column, labels: list[str]) -> Column:
    """Trimmed ``value`` is exactly one of ``labels``."""
    return F.trim(value).isin(labels)


def is_json_list(text: Column) -> Column:
    """The text is a JSON array (as object fields render lists)."""
    return F.trim(text).startswith("[") & F.try_parse_json(text).isNotNull()


def task_valid(task: Column, fields: Column) -> Column:
    """Validity rule of a reply for its task, given its object fields (null fields: invalid)."""
    def has(name):
        return fields.getItem(name).isNotNull()

    return (
        F.when(fields.isNull(), F.lit(False))
        .when(task == "region", F.coalesce(is_label(fields.getItem("classification"), REGION_LABELS_7), F.lit(False)))
        .when(task == "facility", F.coalesce(is_label(fields.getItem("category"), FACILITY_LABELS), F.lit(False)))
        .when(task == "best_email", has("best_email"))
        .when(task == "site_facts", has("email"))
        .when(task == "team_pages", F.coalesce(is_json_list(fields.getItem("team_pages")), F.lit(False)))
        .when(task == "query", has("query"))
        .when(task == "company_answer", has("Company Name"))
        .otherwise(F.lit(True))
    )


def task_value(task: Column, fields: Column) -> Column:
    """The answer field of a reply for its task, as text (null for batch replies)."""
    branches = None
    for name, field in TASK_FIELD.items():
        cond = task == name
        branches = F.when(cond, fields.getItem(field)) if branches is None else branches.when(cond, fields.getItem(field))
    return branches


# ---- lookup-service bodies -------------------------------------------------

def is_json_text(text) -> bool:
    """The whole text is one JSON value (plain Python; used by the UDF)."""
    if text is None:
        return False
    try:
        json.loads(text, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return False
    return True


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


@F.pandas_udf(T.BooleanType())
def body_parses(bodies: pd.Series) -> pd.Series:
    """True when the body is JSON text (any JSON value, repeated keys allowed, nothing after it)."""
    return bodies.map(is_json_text).astype(bool)


def body_status(body: Column) -> Column:
    """Top-level 'status' text of a JSON body; null when absent or the body is no object."""
    return F.get_json_object(body, "$.status")


# Reply shapes of the lookup services, with only the fields the jobs read.  Numbers
# are read as text and cast afterwards, since bodies sometimes quote them.
FINDPLACE_SCHEMA = "status string, candidates array<struct<place_id: string>>"
DETAILS_SCHEMA = (
    "status string, result struct<name: string, website: string, url: string, "
    "formatted_address: string, adr_address: string, formatted_phone_number: string, "
    "international_phone_number: string, geometry: struct<location: struct<lat: string, lng: string>>, "
    "plus_code: map<string,string>, types: array<string>>"
)
TEXTSEARCH_SCHEMA = (
    "status string, error_message string, results array<struct<place_id: string, "
    "formatted_address: string, types: array<string>, rating: string, user_ratings_total: string, "
    "geometry: struct<location: struct<lat: string, lng: string>>>>"
)
PLACES_NEW_SCHEMA = (
    "places array<struct<displayName: struct<text: string>, formattedAddress: string, "
    "websiteUri: string, internationalPhoneNumber: string, nationalPhoneNumber: string, "
    "location: struct<latitude: string, longitude: string>>>"
)
ENTITY_SCHEMA = "itemListElement array<struct<result: struct<name: string, url: string>>>"
WEBSEARCH_SCHEMA = "web struct<results: array<struct<url: string>>>"
