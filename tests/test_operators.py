"""Operator properties: batches, upserts, walks, streams, CSV round trip."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from leadforge.operators.batching import assign_batches
from leadforge.plans import leads, locations
from leadforge.sources.tables import LOCATION_COLUMNS, read_table
from leadforge.streaming import jobs
from tests.conftest import data_root


def test_batches_cover_every_row_once_across_partitions(spark):
    # Made-up keys with repeats and nulls, spread over many partitions.
    rnd = random.Random(7)
    rows = [(f"k{rnd.randint(0, 40):03d}" if i % 9 else None, i % 3) for i in range(537)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(13)
    out = assign_batches(df, [F.col("k").asc_nulls_first(), F.col("v")], 20).collect()
    assert len(out) == 537
    assert sorted((r["batch"], r["pos"]) for r in out) == [(i // 20, i % 20 + 1) for i in range(537)]
    keys = sorted(((k is not None, k or "", v) for k, v in rows))
    got = sorted(out, key=lambda r: (r["batch"], r["pos"]))
    assert [(r["k"] is not None, r["k"] or "", r["v"]) for r in got] == keys
    sizes = {r["batch"]: r["batch_size"] for r in out}
    assert all(s == 20 for b, s in sizes.items() if b < 26) and sizes[26] == 17


def test_lead_stream_restart_adds_nothing_twice(spark, scratch):
    root = os.path.join(data_root(), "sf0.01")
    work = os.path.join(scratch, "stream")
    first = jobs.run_lead_stream(spark, root, work).collect()
    again = jobs.run_lead_stream(spark, root, work).collect()
    assert len(first) == len(again) == len({r["lead_id"] for r in again})
    batch = {
        r["lead_id"]: (r["name"], r["website"], r["formatted_address"], r["hit"])
        for r in leads.hotel_place_enrich(spark, root).collect()
    }
    assert {r["lead_id"]: (r["name"], r["website"], r["formatted_address"], r["hit"]) for r in again} == batch


def test_reply_status_stream_rerun_counts_once(spark, scratch):
    root = os.path.join(data_root(), "sf0.01")
    work = os.path.join(scratch, "tally")
    first = {tuple(r) for r in jobs.run_reply_status_stream(spark, root, work).collect()}
    again = {tuple(r) for r in jobs.run_reply_status_stream(spark, root, work).collect()}
    assert first == again
    log = read_table(spark, root, "model_replies")
    exact = {
        r["task"]: (r["replies"], r["rows"] - r["replies"], r["requests"])
        for r in log.groupBy("task").agg(
            F.count_distinct("reply_id").alias("replies"), F.count(F.lit(1)).alias("rows"),
            F.count_distinct("request_key").alias("requests"),
        ).collect()
    }
    assert {t[0]: (t[1], t[2], t[3]) for t in again} == exact


def test_page_stream_matches_batch_rule(spark, scratch):
    root = os.path.join(data_root(), "sf0.01")
    got = {r["site_id"]: (tuple(r["emails"]), r["n_urls"]) for r in jobs.run_page_stream_site_emails(spark, root, os.path.join(scratch, "p")).collect()}
    pages_df = read_table(spark, root, "site_pages")
    from leadforge.operators.latest import latest_rows
    from leadforge.functions.emails import relaxed_emails

    cur = latest_rows(pages_df.select("url", "site_id", "fetched_at", "page_id", "html"), ["url"], ["fetched_at", "page_id"])
    want = {}
    for r in cur.select("site_id", F.coalesce(relaxed_emails(F.col("html")), F.array()).alias("e")).collect():
        s = want.setdefault(r["site_id"], [set(), 0])
        s[0] |= set(r["e"])
        s[1] += 1
    assert got == {k: (tuple(sorted(v[0])), v[1]) for k, v in want.items()}


def test_csv_roundtrip_keeps_values(spark):
    # Made-up rows with commas, quotes, line breaks, blanks and non-ASCII letters.
    rows = [
        ("L1", 'a, "quoted"\nline', " pad ", "Mühlhausen", None, "", "x", "São Bento", "nan"),
        ("L2", None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LOCATION_COLUMNS))
    from leadforge.session import scratch_path
    from leadforge.sources.tables import LOCATIONS

    path = scratch_path(spark, "csv-test")
    locations.write_csv(df, path)
    back = locations.read_csv(spark, path, LOCATIONS).collect()
    norm = {tuple(None if v == "" else v for v in r) for r in back}
    assert norm == {tuple(None if v == "" else v for v in r) for r in rows}


def test_locations_csv_roundtrip_query(spark):
    root = os.path.join(data_root(), "sf0.01")
    back = sorted(tuple(None if v == "" else v for v in r) for r in locations.locations_csv_roundtrip(spark, root).collect())
    src = sorted(tuple(None if v == "" else v for v in r) for r in read_table(spark, root, "locations").collect())
    assert back == src


def test_bucketed_table_joins_without_shuffling_it(spark):
    from leadforge.operators.bucketing import release, write_bucketed

    big = spark.range(5000).select((F.col("id") % 700).cast("string").alias("url"), F.col("id").alias("v"))
    table, name = write_bucketed(big, "url", "test_bucketed")
    assert sorted(tuple(r) for r in table.collect()) == sorted(tuple(r) for r in big.collect())
    small = spark.range(50).select((F.col("id") * 3).cast("string").alias("url"))
    # A sort-merge join, so both sides need url partitioning; only the small side may move.
    joined = small.hint("merge").join(table, "url")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    exchanged = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanged) == 1 and "SortMergeJoin" in plan
    assert joined.count() == big.filter(F.col("url").isin([str(i * 3) for i in range(50)])).count()
    release(spark, name)
    assert not spark.catalog.tableExists(name)


def test_broadcast_only_below_the_byte_bound(spark):
    from leadforge.operators.sizing import broadcast_if_small

    side = spark.range(100).select(F.col("id"), F.lpad(F.col("id").cast("string"), 100, "x").alias("url"))
    big = spark.range(1000).select((F.col("id") % 100).alias("id"))

    def broadcast_in_plan(bound):
        plan = big.join(broadcast_if_small(side, bound), "id")._jdf.queryExecution().executedPlan().toString()
        return "BroadcastHashJoin" in plan

    assert broadcast_in_plan(100 * 108)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert not broadcast_in_plan(100 * 108 - 1)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
