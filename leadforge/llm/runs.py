"""Periodic runs in texts: stretches of words that repeat a shorter stretch again and again.

A suffix automaton holds every stretch of words that a text contains.  Its states form a
tree in which the suffixes of what has been read so far lie on one path from the root.
As each word is appended, that path takes the word's number as its colour, as the access
of a link-cut tree does.  A segment of the path that had the colour j before names the
longest suffix whose last occurrence ended at j.  If that suffix is no shorter than the
distance to j, it closes a square, and the square is extended to its run.

The tree is complete before the first access, so its paths can be kept as stacks of coloured
segments on heavy paths instead of in splay trees; an access costs the same.

Only words that lie in some repeated six-word stretch can belong to a run of twelve words or
more.  All others are set aside first, by hashes of all such stretches at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.functions._shipping import ship_by_value
from leadforge.llm.tables import texts
from leadforge.llm.worker import WordHasher, mixed, non_space_bytes, row_blocks, text_buffer, worker_state

ship_by_value(__name__)

SHORTEST = 12  # words in a run, at least
RUN = "array<struct<start: long, length: long, period: long>>"


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """(length, link) of each state of the words' suffix automaton, and each prefix's state."""
    length, link, following, prefixes, last = [0], [-1], [{}], [], 0
    for word in words:
        state = len(length)
        length.append(length[last] + 1)
        link.append(0)
        following.append({})
        at = last
        while at >= 0 and word not in following[at]:
            following[at][word] = state
            at = link[at]
        if at >= 0:
            target = following[at][word]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(length)
                length.append(length[at] + 1)
                link.append(link[target])
                following.append(following[target].copy())
                while at >= 0 and following[at].get(word) == target:
                    following[at][word] = copy
                    at = link[at]
                link[target] = link[state] = copy
        prefixes.append(state)
        last = state
    return length, link, prefixes


def _heavy_paths(length: list[int], link: list[int]) -> list[int]:
    """The top state of each state's heavy path."""
    order = np.argsort(np.array(length), kind="stable").tolist()
    below, heavy = [1] * len(length), [-1] * len(length)
    for state in reversed(order[1:]):
        parent = link[state]
        below[parent] += below[state]
        if heavy[parent] < 0 or below[state] > below[heavy[parent]]:
            heavy[parent] = state
    top = list(range(len(length)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def _reach(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, in direction ``step``, equal the word one period behind."""
    reached, size = 0, 16
    while True:
        if step > 0:
            ahead = words[at + reached : at + reached + size]
            behind = words[at + reached - period : at + reached - period + len(ahead)]
            same = ahead == behind
        else:
            low, high = max(0, at - reached - size + 1), at - reached + 1
            same = (words[low:high] == words[low + period : high + period])[::-1]
        if not same.all():
            return reached + int(np.argmin(same))
        reached += len(same)
        if len(same) < size:
            return reached
        size *= 4


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs in a list of word numbers, by start, then period."""
    length, link, prefixes = _automaton(words.tolist())
    top = _heavy_paths(length, link)
    # Per heavy path, its coloured segments from the bottom up: (length of the segment's lowest state, colour).
    coloured: dict[int, list[tuple[int, int]]] = {}
    found, known = [], {}
    for i, state in enumerate(prefixes):
        while state > 0:
            path, own = top[state], length[state]
            segments = coloured.setdefault(path, [])
            while segments:
                low, before = segments[-1]
                suffix, distance = min(low, own), i - before
                if suffix >= distance and known.get(distance, -1) < i:
                    start = i - distance + 1
                    start -= _reach(words, start - 1, distance, -1)
                    end = i + 1 + _reach(words, i + 1, distance, 1)
                    known[distance] = end - 1
                    if end - start >= max(SHORTEST, 2 * distance):
                        found.append((start, end - start, distance))
                if low > own:
                    break
                segments.pop()
            segments.append((own, i))
            state = link[path]
    return sorted(found, key=lambda r: (r[0], r[2]))


def _candidates(words: np.ndarray, first_word: np.ndarray, hasher: WordHasher) -> np.ndarray:
    """Marks words of a block of texts that lie in a six-word stretch which their text repeats."""
    half, count = SHORTEST // 2, len(words)
    marked = np.zeros(count + 1, np.int64)
    if count >= half:
        row = np.repeat(np.arange(len(first_word) - 1), np.diff(first_word))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * hasher.powers[:count], dtype=np.uint64)])
        starts = np.flatnonzero(first_word[row + 1] - np.arange(count) >= half)
        stretch = mixed((sums[starts + half] - sums[starts]) * hasher.inverses[starts]) ^ mixed(row[starts].astype(np.uint64) + np.uint64(1))
        order = np.argsort(stretch)
        same = stretch[order[1:]] == stretch[order[:-1]]
        again = starts[np.unique(np.concatenate([order[1:][same], order[:-1][same]]))]
        marked[again] += 1
        np.subtract.at(marked, again + half, 1)
    return np.cumsum(marked)[:-1] > 0


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = worker_state("exact_words", lambda: WordHasher(non_space_bytes(), exact=True))
    for batch in batches:
        raw, offsets = text_buffer(batch.column(1))
        runs, collapsed = [], []
        for first, last in row_blocks(offsets):
            part, at = raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            words, _, _, first_word = hasher(part, at)
            marked = _candidates(words, first_word, hasher)
            for k in range(last - first):
                a, b = first_word[k], first_word[k + 1]
                edges = np.flatnonzero(np.diff(np.concatenate([[0], marked[a:b], [0]]))).reshape(-1, 2)
                found = []
                for start, end in edges[edges[:, 1] - edges[:, 0] >= SHORTEST].tolist():
                    numbers = np.unique(words[a + start : a + end], return_inverse=True)[1]
                    found += [(start + s, n, q) for s, n, q in runs_of(numbers)]
                kept = part[at[k] : at[k + 1]].tobytes().split()  # bytes part at the blank and at tab to carriage return
                if found:
                    dropped = np.zeros(len(kept), bool)
                    for s, n, q in found:
                        dropped[s + q : s + n] = True
                    kept = [w for w, gone in zip(kept, dropped.tolist()) if not gone]
                runs.append([{"start": s, "length": n, "period": q} for s, n, q in found])
                collapsed.append(b" ".join(kept))
        item = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(runs, pa.list_(item)), pa.array(collapsed, pa.binary()).cast(pa.string())],
            names=["doc_id", "runs", "collapsed"],
        )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, runs and the collapsed text.

    A run is a stretch of at least twelve words that consists of two or more rounds of its
    smallest ``period`` words, the last round perhaps cut short, and can't be extended to
    either side.  ``runs`` lists them by start, then period.  ``collapsed`` keeps only the
    first round of each run, joined by one blank.  Words are parted by white space and
    compared as they are.  A null, empty or blank text has no runs and collapses to an empty
    one.  Rows that repeat a doc_id, or have none, are each handled on their own.
    """
    return texts(docs).mapInArrow(_find, f"doc_id long, runs {RUN}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest run, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("n"), (-r["start"]).alias("s"), (-r["period"]).alias("q"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", best.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.s")).alias("start"), F.col("best.n").alias("length"),
        (-F.col("best.q")).alias("period"), F.expr("1000 * best.n div -best.q").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
