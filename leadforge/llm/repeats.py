"""Passages that documents repeat from one another: winnowed anchors, extended both ways.

Of the five-word runs in every ``window`` of words, the one with the least hash is an
anchor, so two equal windows always share one.  Anchors that occur only once are dropped.
Each occurrence of another is a seed.  It is first extended as far as any window around it
reaches, to both sides at once.  Where that whole stretch also stands in an earlier
document, it is a repeat.  Only the seeds at the ends of repeats are left; they are extended
window by window.  Touching stretches are joined to maximal repeats.

Occurrences meet in aggregates and joins on equal content, never pair by pair, so a passage
that very many documents hold costs one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadforge.functions._shipping import ship_by_value
from leadforge.llm.tables import stored, texts
from leadforge.llm.worker import WordHasher, mixed, non_space_bytes, row_blocks, text_buffer, worker_state

ship_by_value(__name__)

ANCHOR_WORDS = 5
OWNER = "doc_id long, part long"  # part tells apart rows that share a doc_id


class Winnowed:
    """Anchors and windows of a block of texts, as positions in one array of all its words."""

    def __init__(self, hasher: WordHasher, raw: np.ndarray, offsets: np.ndarray, window: int):
        words, _, _, self.first_word = hasher(raw, offsets)
        count, lengths = len(words), np.diff(self.first_word)
        self.row = np.repeat(np.arange(len(lengths)), lengths)
        self.window, self.inverses = window, hasher.inverses
        self.sums = np.zeros(count + 1, np.uint64)
        np.cumsum(words * hasher.powers[:count], out=self.sums[1:])
        self.starts = np.flatnonzero(self.first_word[self.row + 1] - np.arange(count) >= window)
        short = self.spans(np.arange(max(0, count - ANCHOR_WORDS + 1)), ANCHOR_WORDS)
        least = short[self.starts] if len(self.starts) else np.zeros(0, np.uint64)
        steps = range(window - ANCHOR_WORDS + 1)
        for k in steps:
            least = np.minimum(least, short[self.starts + k])
        chosen = np.zeros(count, bool)
        for k in steps:
            chosen[self.starts[short[self.starts + k] == least] + k] = True
        self.anchor_of_window, self.at = least, np.flatnonzero(chosen)
        self.anchors = short[self.at]

    def spans(self, start: np.ndarray, length) -> np.ndarray:
        """Hashes of the ``length`` words from each position in ``start``."""
        return mixed((self.sums[start + length] - self.sums[start]) * self.inverses[start])


def _blocks(batch: pa.RecordBatch, window: int) -> Iterator[tuple[int, Winnowed]]:
    """(first row, block) for blocks of a batch's texts, its last column."""
    hasher = worker_state("exact_words", lambda: WordHasher(non_space_bytes(), exact=True))
    raw, offsets = text_buffer(batch.column(batch.num_columns - 1))
    for first, last in row_blocks(offsets):
        part = raw[offsets[first] : offsets[last]]
        yield first, Winnowed(hasher, part, offsets[first : last + 1] - offsets[first], window)


def _longs(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64) if x.dtype == np.uint64 else x.astype(np.int64))


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in _blocks(batch, window):
                yield pa.RecordBatch.from_arrays([_longs(block.anchors)], names=["anchor"])

    return run


def _seeds(window: int):
    """Each anchor with the stretch that all windows around it cover, and that stretch's hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = [batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1)]
            for first, block in _blocks(batch, window):
                row = block.row[block.at]
                start = np.maximum(block.at - (window - ANCHOR_WORDS), block.first_word[row])
                end = np.minimum(block.at + window, block.first_word[row + 1])
                columns = block.anchors, block.spans(start, end - start), *(x[first + row] for x in owners)
                places = start - block.first_word[row], end - block.first_word[row]
                yield pa.RecordBatch.from_arrays(
                    [*map(_longs, (*columns, *places))], names=["anchor", "stretch", "doc_id", "part", "start", "end"]
                )

    return run


def _windows(window: int):
    """The windows whose anchor is among those asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = [batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1)]
            asked = batch.column(2)
            ends = np.concatenate([[0], np.cumsum(asked.value_lengths().to_numpy(zero_copy_only=False))])
            flat = asked.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            for first, block in _blocks(batch, window):
                row = block.row[block.starts]
                # An anchor counts only in the row that asks for it.
                wanted = flat[ends[first] : ends[first + len(block.first_word) - 1]]
                owner = np.repeat(np.arange(len(block.first_word) - 1), np.diff(ends[first : first + len(block.first_word)]))
                salt = lambda rows: mixed(rows.astype(np.uint64) + np.uint64(1))
                kept = np.flatnonzero(np.isin(block.anchor_of_window ^ salt(row), wanted ^ salt(owner)))
                start, row = block.starts[kept], row[kept]
                columns = block.anchor_of_window[kept], block.spans(start, window), *(x[first + row] for x in owners)
                yield pa.RecordBatch.from_arrays(
                    [*map(_longs, (*columns, start - block.first_word[row]))], names=["anchor", "stretch", "doc_id", "part", "start"]
                )

    return run


def _told_apart(docs: DataFrame) -> DataFrame:
    """(doc_id, part, text): part is 0 unless several rows share the doc_id, or it is missing."""
    rows = texts(docs)
    several = stored(rows.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id", F.lit(True).alias("several")), "repeated-ids")
    own = F.when(F.col("several") | F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(0)
    return rows.join(several, "doc_id", "left").select("doc_id", own.cast("long").alias("part"), "text")


def _earlier(found: DataFrame) -> DataFrame:
    """``found`` with whether the same stretch stands in a document with a smaller doc_id."""
    held = found.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")).where("holder < last")
    # Stored first, so that the join can split the rows of a very common stretch over many tasks.
    return found.join(stored(held.drop("last"), "holders"), ["anchor", "stretch"], "left").withColumn("repeated", F.coalesce(F.col("doc_id") > F.col("holder"), F.lit(False)))


def _find(rows: DataFrame, window: int) -> DataFrame:
    """(doc_id, part, start, end) of the maximal repeats in rows of ``_told_apart``."""
    named = rows.where("doc_id IS NOT NULL")
    shared = stored(named.mapInArrow(_anchors(window), "anchor long").groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    seed = f"anchor long, stretch long, {OWNER}, start long, end long"
    seeds = stored(named.mapInArrow(_seeds(window), seed).join(shared, "anchor", "left_semi"), "seeds")
    extended = stored(_earlier(seeds), "extended")

    left = extended.where("NOT repeated").select("anchor", "doc_id", "part")
    several = left.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    # A document's list is no longer than its text.
    asked = stored(left.join(several, "anchor", "left_semi").groupBy("doc_id", "part").agg(F.collect_set("anchor").alias("anchors")), "ends")
    single = named.join(asked, ["doc_id", "part"]).select("doc_id", "part", "anchors", "text")
    windows = stored(single.mapInArrow(_windows(window), f"anchor long, stretch long, {OWNER}, start long"), "windows")

    found = extended.where("repeated").select("doc_id", "part", "start", "end").union(
        _earlier(windows).where("repeated").select("doc_id", "part", "start", F.col("start") + window)
    )
    ordered = Window.partitionBy("doc_id", "part").orderBy("start", "end")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reached, F.lit(True)).cast("long")
    return (
        found.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "part", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("stretch")
    )


def repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Maximal repeats: doc_id and the start and end (exclusive) of a stretch of words.

    Every run of ``window`` words (at least five) in the stretch also stands in a document
    with a smaller doc_id, and no neighbouring run does.  Words are parted by white space
    and compared as they are.  Null, empty and shorter texts have no repeats.  Rows without
    a doc_id take no part.  Rows that share a doc_id don't count as earlier than each other.
    """
    return _find(_told_apart(docs), window).drop("part")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, removed, kept = [], [], []
        for text, ranges in zip(batch.column(1), batch.column(2)):
            words = (text.as_py() or "").encode().split()  # bytes part at the blank and at tab to carriage return
            n, left, at = len(words), [], 0
            for r in ranges.as_py() or ():
                left += words[at : r["start"]]
                at = r["end"]
            left += words[at:]
            totals.append(n)
            removed.append(n - len(left))
            kept.append(b" ".join(left))
        arrays = [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed and ``kept``, the text without its repeats.

    Kept words are joined by one blank.  What counts as a repeat is stated in ``repeats``;
    rows without a doc_id keep all words, and a null text is empty.
    """
    rows = _told_apart(docs)
    per_text = _find(rows, window).groupBy("doc_id", "part").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("ranges"))
    cut = rows.join(stored(per_text, "repeats"), ["doc_id", "part"], "left").select("doc_id", "text", "ranges")
    return cut.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")
