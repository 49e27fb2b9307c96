"""Repeated passages, periodic runs and whitened vectors against brute force, odd rows included.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from leadforge.llm import repeats, runs, whitening

RANDOM = random.Random(9)
DOCS = "doc_id long, text string, part string, start string"  # two columns clash with names used inside


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


def words_of(text):
    return (text or "").encode().split()


def passages(count: int, kinds: int = 300) -> list[str]:
    """Texts that share passages of every length around the window's, at starts, ends and in between."""
    vocabulary = [f"w{k}" for k in range(kinds)]
    source = RANDOM.choices(vocabulary, k=400)
    out = []
    for _ in range(count):
        words = []
        for _ in range(RANDOM.randint(0, 6)):
            words += RANDOM.choices(vocabulary, k=RANDOM.choice([0, 1, 7, 30]))
            at = RANDOM.randrange(380)
            words += source[at : at + RANDOM.choice([5, 12, 13, 14, 20, 21, 60])]
        out.append(" ".join(words))
    return out


def without_repeats(rows, window):
    first = {}
    for i, text in rows:
        words = words_of(text)
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            if i is not None:
                first[key] = min(i, first.get(key, i))
    for i, text in rows:
        words = words_of(text)
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            if i is not None and first[tuple(words[k : k + window])] < i:
                gone[k : k + window] = [True] * window
        yield i or 0, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()


ODD = [(None, "a b c " * 20), (901, None), (902, ""), (903, " \t\n"), (904, "é 漢字\xa0🙂 " * 9), (905, "é 漢字\xa0🙂 " * 9), (906, "Word " * 30), (907, "word " * 30)]


@pytest.mark.parametrize("window", [13, 8])
def test_repeats_equal_brute_force(spark, window):
    rows = [*enumerate(passages(120)), *ODD, (5, passages(1)[0]), (907, "word " * 30), (None, "a b c " * 20)]
    RANDOM.shuffle(rows)
    got = repeats.without_repeats(docs(spark, rows), window).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept) for r in got) == sorted(without_repeats(rows, window))


def test_repeats_are_maximal_stretches(spark):
    shared = [f"s{k}" for k in range(40)]
    rows = [(1, " ".join(["a", *shared, "b"])), (2, " ".join(["c"] * 3 + shared + ["d", *shared[:13]])), (3, " ".join(shared[:12]))]
    got = {(r.doc_id, r.start, r.end) for r in repeats.repeats(docs(spark, rows)).collect()}
    assert got == {(2, 3, 43), (2, 44, 57)}


def test_long_texts_with_one_word_and_with_a_long_copy(spark):
    long = " ".join(RANDOM.choices([f"w{k}" for k in range(5000)], k=200_000))  # over 1 MB
    rows = [(1, long), (2, "x " + long), (3, "same " * 250_000), (4, "same " * 14)]
    got = {r.doc_id: (r.n_words, r.n_removed) for r in repeats.without_repeats(docs(spark, rows)).collect()}
    assert got == {1: (200_000, 0), 2: (200_001, 200_000), 3: (250_000, 0), 4: (14, 14)}
    found = {r.doc_id: r.runs for r in runs.periodic_runs(docs(spark, rows[2:])).collect()}
    assert found[3] == [(0, 250_000, 1)] and found[4] == [(0, 14, 1)]


def brute_runs(words):
    found, n = [], len(words)
    for q in range(1, n // 2 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            stretch = words[start : end + q]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, q))
            if end > start and len(stretch) >= max(12, 2 * q) and not smaller:
                found.append((start, len(stretch), q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic(n):
    """Words of few kinds, often with a repeated stretch in them."""
    words = RANDOM.choices("abcdefgh"[: RANDOM.choice([1, 2, 3, 8])], k=n)
    if n > 12 and RANDOM.random() < 0.6:
        at, q = RANDOM.randrange(n - 4), RANDOM.randint(1, n // 3)
        words[at : at + 3 * q] = (words[at : at + q] * 3)[: len(words[at : at + 3 * q])]
    return words


def test_runs_equal_brute_force(spark):
    rows = [(k, "  ".join(periodic(RANDOM.randint(0, 70)))) for k in range(1500)] + ODD + [(7, "a b " * 9)]
    want = []
    for i, text in rows:
        words = words_of(text)
        found, kept = brute_runs(words), [True] * len(words)
        for s, n, q in found:
            kept[s + q : s + n] = [False] * (n - q)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in found)
        best = min(found, key=lambda r: (-r[1], r[0], r[2])) if found else None
        want.append((
            i or 0, len(found), *((best[0], best[1], best[2], 1000 * best[1] // best[2]) if best else (-1,) * 4),
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(b" ".join(w for w, k in zip(words, kept) if k)).hexdigest(),
        ))
    got = [tuple(-1 if v is None else v for v in r) for r in runs.run_digests(docs(spark, rows).na.fill(0, ["doc_id"])).collect()]
    assert sorted(got) == sorted(want)


VECTORS = "vec_id long, embedding array<float>, n string, x string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "a", "b") for i, v in rows], VECTORS)


def test_whitened_vectors_equal_the_dense_solution(spark):
    random = np.random.default_rng(2)
    data = (random.standard_normal((500, 20)) @ np.diag(np.linspace(3, 0.5, 20))).astype(np.float32).tolist()
    odd = [(900, None), (901, [None] * 20), (902, [float("nan")] * 20), (903, [1.0]), (904, []), (905, [float("inf")] * 20), (None, data[3]), (3, data[3])]
    rows = [*enumerate(data), *odd]
    got = whitening.whiten(vectors(spark, rows)).collect()
    x = np.floor(256 * np.array(data, float))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    want = (x - x.mean(0)) @ axes / np.sqrt(values)
    assert len(got) == 4 * 502 and {r.n for r in got} == {500}
    by_row = {(r.vec_id, r.component): r for r in got}
    for c in range(4):
        ours = np.array([by_row[k, c + 1].whitened for k in range(500)])
        assert np.abs(ours * np.sign(ours[0] * want[0, c]) - want[:, c]).max() < 1e-9
        assert abs(by_row[0, c + 1].explained * np.cov(x.T, bias=True).trace() / values[c] - 1) < 1e-12
    assert got[0].identity_error < 1e-12
    whole = x.astype(int)
    assert all(by_row[k, 1].deviation == sum((500 * int(a) - int(s)) ** 2 for a, s in zip(whole[k], whole.sum(0))) for k in range(500))


def test_whitening_without_variance_or_rows(spark):
    assert whitening.whiten(vectors(spark, [])).collect() == []
    assert whitening.whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    flat = whitening.whiten(vectors(spark, [(k, [float(k), 1.0, 2.0]) for k in range(5)])).collect()
    assert {r.component for r in flat} == {1} and abs(flat[0].explained - 1) < 1e-12


def test_deviation_is_exact_beyond_double_precision():
    x = np.array([[2**40, -(2**40) + 1]])
    assert whitening._deviations(x, 3, [2**41, 5]) == [None]
    assert whitening._deviations(x >> 12, 3, [2**29, 5]) == [sum((3 * int(a) - s) ** 2 for a, s in zip((x >> 12)[0], [2**29, 5]))]


def test_empty_tables_have_no_repeats_or_runs(spark):
    none = docs(spark, [])
    assert repeats.without_repeats(none).collect() == repeats.repeats(none).collect() == runs.periodic_runs(none).collect() == []
