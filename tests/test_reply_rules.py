"""Reject reasons and the location master on rows made up for each rule."""

from __future__ import annotations

import datetime as dt
import json

from leadforge.plans import locations
from leadforge.sources.tables import SCHEMAS

AT = dt.datetime(2026, 1, 1)


def write(spark, folder, name, rows):
    """A table of ``rows`` (dicts); columns that a row doesn't name are null."""
    schema = SCHEMAS[name]
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")


def reply(reply_id, task, key, answer):
    text = answer if answer is None or isinstance(answer, str) else json.dumps(answer)
    return {"reply_id": reply_id, "task": task, "request_key": key, "attempt": 1, "reply": text, "received_at": AT}


def test_location_master_prefers_one_raw_row(spark, scratch):
    # 'A': only the second spelling was found.  'B': the clean spelling wins without a hit.  'C': no address.
    # 'D': neither spelling is clean nor found, so the first by code point gives its answers.
    spellings = [("A", "  Mill Lane 1"), ("A", " Mill Lane 1 "), ("B", "Main Road 2"), ("B", " Main Road 2"), ("C", None), (" D", " High Street 3"), ("D ", "High Street 3 ")]
    write(spark, scratch, "locations", [{"LocationID": i, "FullPostalAddress": a} for i, a in spellings])
    hit = lambda place: json.dumps({"status": "OK", "results": [{"place_id": place}]})
    found = [(" Mill Lane 1 ", "p1"), (" Main Road 2", "p2")]
    write(spark, scratch, "service_replies", [
        {"reply_id": k, "service": "textsearch", "request_key": a, "http_status": 200, "body": hit(p), "received_at": AT} for k, (a, p) in enumerate(found)
    ])
    write(spark, scratch, "model_replies", [
        reply(1, "region", "C", {"classification": "APAC"}), reply(2, "region", " D", {"classification": "EMEA"}), reply(3, "region", "D ", {"classification": "APAC"}),
    ])
    got = {r.LocationID: (r.FullPostalAddress, r.place_id, r.geo_status, r.region) for r in locations.location_master(spark, scratch).collect()}
    assert got == {
        "A": ("Mill Lane 1", "p1", "OK", None), "B": ("Main Road 2", None, "MISSING", None),
        "C": (None, None, "NO_INPUT", "APAC"), "D": ("High Street 3", None, "MISSING", "EMEA"),
    }
