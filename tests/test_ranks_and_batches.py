"""Page ranks, bounded batches and page versions against dense solutions and plain loops.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest

from leadforge.operators.packing import bounded_batches
from leadforge.operators.ranks import page_ranks
from leadforge.plans import pages, requests

RANDOM = random.Random(8)


def dense_ranks(names, starts, links):
    """The stationary distribution by solving the whole system."""
    n, place = len(names), {u: k for k, u in enumerate(names)}
    begins = np.array([float(u in starts or not starts) for u in names])
    begins /= begins.sum()
    step = np.zeros((n, n))
    for u in names:
        out = [place[b] for a, b in links if a == u]
        step[:, place[u]] = begins
        if out:
            step[:, place[u]] = 0.15 * begins
            for k in out:
                step[k, place[u]] += 0.85 / len(out)
    solved = np.linalg.lstsq(np.vstack([step - np.eye(n), np.ones(n)]), np.append(np.zeros(n), 1), rcond=None)[0]
    return dict(zip(names, solved))


@pytest.mark.parametrize("links_per_task", [1_000_000, 25])
def test_ranks_equal_the_dense_solution(spark, links_per_task):
    page_rows, link_rows, want = [], [], {}
    for site in range(1, 7):
        names = [f"u{k}" for k in range(RANDOM.choice([1, 2, 5, 12]))]
        links = {(RANDOM.choice(names), RANDOM.choice(names)) for _ in range(3 * len(names))}
        links = {(a, b) for a, b in links if a != b}
        starts = set(names[: site % 3])
        page_rows += [(site, u, u in starts) for u in names]
        link_rows += [(site, a, b) for a, b in links]
        want |= {(site, u): r for u, r in dense_ranks(names, starts, links).items()}
    found = page_ranks(
        spark.createDataFrame(page_rows, "site_id long, url string, start boolean"),
        spark.createDataFrame(link_rows, "site_id long, url string, target string"), links_per_task,
    ).collect()
    assert {(r.site_id, r.url) for r in found} == set(want) and len(found) == len(want)
    assert all(abs(r["rank"] - want[r.site_id, r.url]) < 1e-9 for r in found)


def test_site_page_rank_sums_to_one(spark, sf0001):
    found = pages.site_page_rank(spark, sf0001).collect()
    sums = {}
    for r in found:
        sums[r.site_id] = sums.get(r.site_id, 0) + r["rank"]
    assert sums and all(abs(s - 1) < 1e-9 for s in sums.values())


def greedy(rows, most):
    """{(group, key): (batch, pos, length of the batch)} by one loop."""
    placed, totals = {}, {}
    batch = pos = used = 0
    before = None
    for group, key, length in sorted(rows):
        if group != before or used + length > most:
            batch, pos, used = (1 if group != before else batch + 1), 0, 0
        pos, used, before = pos + 1, used + length, group
        placed[group, key] = batch, pos
        totals[group, batch] = used
    return {k: (b, p, totals[k[0], b]) for k, (b, p) in placed.items()}


def test_batches_equal_a_loop(spark):
    for kinds in ([0, 1, 3, 9, 10, 11, 30], [1], [50]):
        rows = [(g, f"{k:03}", RANDOM.choice(kinds)) for g, n in (("a", 70), ("b", 1), ("c", 33)) for k in range(n)]
        RANDOM.shuffle(rows)
        table = spark.createDataFrame(rows, "task string, key string, chars long")
        got = bounded_batches(table.repartition(3), "task", "key", "chars", 10).collect()
        assert {(r.task, r.key): (r.batch, r.pos, r.batch_length) for r in got} == greedy(rows, 10)
    assert bounded_batches(table.limit(0), "task", "key", "chars", 10).collect() == []


def test_next_round_batches_cover_every_request_once(spark, sf0001):
    asked = [(r.task, r.request_key, len(r.input)) for r in requests.next_round_prompts(spark, sf0001).collect() if r.input is not None]
    got = requests.next_round_batches(spark, sf0001).collect()
    assert {(r.task, r.request_key): (r.batch, r.pos, r.batch_chars) for r in got} == greedy(asked, 100_000) and len(got) == len(asked)
