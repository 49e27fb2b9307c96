"""Benchmark passages in training texts: spaced-seed hashes, then aligned comparison.

A seed hashes five words at fixed places of a short window and ignores the words
between them, so a changed word at an ignored place does no harm.  The masks
together find every passage of eight words or more in which at most a fifth differ.  Where a
text and a benchmark item share a seed, both are laid side by side at that offset
and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.functions._shipping import ship_by_value
from leadforge.llm.tables import stored, texts
from leadforge.llm.worker import WordHasher, mixed, row_blocks, text_buffer, worker_state
from leadforge.sources.tables import require_columns

ship_by_value(__name__)

MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7), (0, 1, 4, 6, 7))
SHORT_MASKS = ((0,), (0, 1), (0, 1, 2), (0, 1, 2, 3))  # for items of just so many words
EXACT_BELOW = 8  # items of fewer words say too little to be known by a part of them
FILTER_BITS = 22
ITEM_BYTES = 16 << 20  # benchmark text searched for in one pass
OVERLAP = "doc_id long, item_id long, first_word long, n_words long, n_equal long"


def alphanumeric_bytes() -> np.ndarray:
    """Bytes of words: ASCII letters and digits, and all of non-ASCII characters."""
    table = np.zeros(256, bool)
    table[48:58] = table[65:91] = table[97:123] = table[128:] = True
    return table


def seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The seed that starts at each word, as far as its window fits."""
    n = max(0, len(words) - mask[-1])
    total = np.full(n, sum(place << 3 * k for k, place in enumerate(mask)), np.uint64)
    for place in mask:
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[place : place + n]
    return mixed(total)


class Items:
    """Benchmark items with their seeds, sorted for lookup."""

    def __init__(self, items: list[tuple[int, str]], min_words: int, share: float, least_words: int = 5):
        self.hasher, self.min_words, self.share = WordHasher(alphanumeric_bytes()), min_words, share
        self.ids = [i for i, _ in items]
        column = pa.array([t for _, t in items], pa.string())
        raw, offsets = text_buffer(column)
        words, _, _, row = self.hasher(raw, offsets)
        self.words = [words[a:b] for a, b in zip(row, row[1:])]
        short = {len(w) for w in self.words if least_words <= len(w) <= len(SHORT_MASKS)} - {0}
        self.masks = [*MASKS, *(m for m in SHORT_MASKS if len(m) in short)]
        fits = lambda w, m: len(w) >= least_words and (len(m) > len(SHORT_MASKS) or len(m) == len(w))
        found = [(seeds(w, m), k) for k, w in enumerate(self.words) for m in self.masks if fits(w, m)]
        keys = np.concatenate([s for s, _ in found]) if found else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.concatenate([np.full(len(s), k) for s, k in found])[order] if found else keys
        self.place = np.concatenate([np.arange(len(s)) for s, _ in found])[order] if found else keys
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[(self.keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True

    def overlap(self, text: np.ndarray, item: int, shift: int) -> tuple[int, int, int] | None:
        """(first word, words, equal words) of the longest good overlap with the item laid at ``shift``."""
        words = self.words[item]
        low, high = max(0, -shift), min(len(words), len(text) - shift)
        least = min(self.min_words, len(words))
        if high - low < least:
            return None
        equal = text[shift + low : shift + high] == words[low:high]
        share = self.share if len(words) >= min(EXACT_BELOW, self.min_words) else 1.0
        balance = np.concatenate([[0.0], np.cumsum(equal - share)])
        lowest = np.minimum.accumulate(balance)  # a good run may start where the balance was no higher
        best = None
        for end in np.flatnonzero(balance[least:] >= lowest[: len(balance) - least] - 1e-9) + least:
            start = int(np.argmax(balance[: end - least + 1] <= balance[end] + 1e-9))
            if best is None or end - start > best[1] - best[0]:
                best = start, int(end)
        if best is None:
            return None
        return shift + low + best[0], best[1] - best[0], int(equal[best[0] : best[1]].sum())

    def _different(self, text: np.ndarray, pairs: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
        """``pairs`` without those that lay an item beside the same words as an earlier one.

        In a text that repeats itself, an item meets the same stretch at very many places.
        """
        if len(pairs) < 100:
            yield from pairs
            return
        self.hasher._reach(len(text) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text * self.hasher.powers[: len(text)], dtype=np.uint64)])
        seen = set()
        for item, shift in pairs:
            end = shift + len(self.words[item])
            if shift >= 0 and end <= len(text):
                stretch = item, int((sums[end] - sums[shift]) * self.hasher.inverses[shift])
                if stretch in seen:
                    continue
                seen.add(stretch)
            yield item, shift

    def search(self, text: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item id, first word, words, equal words) of each item that overlaps with a text's words."""
        if len(text) < min(map(len, self.masks)):
            return
        pairs = set()
        for mask in self.masks:
            found = seeds(text, mask)
            at = np.flatnonzero(self.filter[(found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
            low, high = (np.searchsorted(self.keys, found[at], side) for side in ("left", "right"))
            for k in np.flatnonzero(high > low):
                span = slice(low[k], high[k])
                pairs.update(zip(self.item[span].tolist(), (at[k] - self.place[span]).tolist()))
        best: dict[int, tuple[int, int, int]] = {}
        for item, shift in self._different(text, sorted(pairs)):
            if (seen := self.overlap(text, item, shift)) and seen[1] > best.get(item, (0, 0))[1]:
                best[item] = seen
        for item, seen in best.items():
            yield self.ids[item], *seen


def overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, share: float = 0.8, least_words: int = 5) -> DataFrame:
    """Benchmark passages found in ``docs``: doc_id, item_id, first_word, n_words, n_equal.

    One row per document and item whose longest common passage has at least
    ``min_words`` words, ``share`` of them equal place by place.  An item shorter than
    that must stand in the text whole, with the same share of equal words, or unchanged
    if it has fewer than eight words.  Items of fewer than ``least_words`` words occur in
    many clean texts; they are searched for only if the caller lowers that bound.  Words are
    runs of letters and digits without regard to ASCII case.  Clean documents have no row.  Repeated rows are each
    searched.  Rows without a doc_id or item_id count as any other.

    The benchmark is taken in parts of about ``ITEM_BYTES``, one pass over the
    documents each, so what the driver holds and the executors get stays bounded.
    """
    require_columns(benchmark, ["item_id", "text"], "benchmark")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts, found = size // ITEM_BYTES + 1, None
    for part in range(parts):
        some = [(r.item_id, r.text) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toLocalIterator()]
        one = texts(docs).mapInArrow(_search(some, min_words, share, least_words), OVERLAP)
        if parts > 1:  # searched at once, so that the driver can let go of this part
            one = stored(one, "overlaps")
        found = one if found is None else found.union(one)
    return found


def _search(some: list[tuple[int, str]], min_words: int, share: float, least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = worker_state(f"benchmark_{hash((tuple(some), min_words, share, least_words))}", lambda: Items(some, min_words, share, least_words))
        for batch in batches:
            raw, offsets = text_buffer(batch.column(1))
            rows = []
            for first, last in row_blocks(offsets):
                words, _, _, row = items.hasher(raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                for k in range(last - first):
                    doc = batch.column(0)[first + k].as_py()
                    rows += [(doc, *seen) for seen in items.search(words[row[k] : row[k + 1]])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=[c.split()[0] for c in OVERLAP.split(", ")])

    return run
