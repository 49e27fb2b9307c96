"""Token ids as Parquet list columns, in document order, for selective reads.

Texts are range-partitioned and sorted by doc_id before they are encoded, so the
files follow document order.  Ids are dictionary- or delta-encoded integers; row
groups and pages are small and indexed, so a reader can fetch a few documents, or
the metadata columns alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from string import punctuation
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadforge.functions._shipping import ship_by_value
from leadforge.llm.tables import texts
from leadforge.llm.worker import row_blocks, text_buffer, worker_state

ship_by_value(__name__)

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",  # integers outside the dictionary are delta-encoded
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}
CACHED_WORDS = 900_000
LATIN_END = "\u0250"  # first character after the Latin letters that have long been settled
# Kinds of UTF-8 bytes.  A bar is no mark, since special tokens such as <|end|> hold it.
SPACE, LETTER, MARK, WIDE = 1, 2, 3, 4
BYTE_KINDS = np.zeros(256, np.uint8)
BYTE_KINDS[[10, 32]] = SPACE
BYTE_KINDS[[b for b in range(128) if chr(b).isalpha()]] = LETTER
BYTE_KINDS[[ord(c) for c in punctuation if c != "|"]] = MARK
BYTE_KINDS[128:] = WIDE
WIDE_LETTERS = [c for c in range(128, ord(LATIN_END)) if chr(c).isalpha() and chr(c).lower().isalpha()]


class WordTokenizer:
    """A lower-casing tokenizer that drops white space, applied to each distinct word once."""

    def __init__(self, definition: str):
        # Spark runs a task per core; the library's own threads would only contend.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.cache = Tokenizer.from_str(definition), {"": b""}
        # The same model without the steps that leave lower-case Latin words as they are.
        # It marks the last token of a word, so words can be told apart by their ids.
        self.latin = Tokenizer(self.tokenizer.model)
        self.latin.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        self.is_last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.is_last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        letters = [c for c in map(chr, range(ord(LATIN_END))) if c.isalpha() and c == c.lower()]
        probe = " ".join([*letters, *map("".join, zip(letters, letters[1:], letters[2:]))])
        one, other = (t.encode(probe, add_special_tokens=False) for t in (self.tokenizer, self.latin))
        self.latin_agrees = (one.ids, one.word_ids) == (other.ids, other.word_ids)

    def _learn_letters(self, words: list[str], latin: bool) -> list[str]:
        """Encode words of letters alone, many in one text; returns those that can't be told apart in it."""
        left = []
        for first in range(0, len(words), 1024):
            some = words[first : first + 1024]
            if latin:
                ids = np.array(self.latin.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
                ends = np.flatnonzero(self.is_last[ids]) + 1
            else:  # each is one unit of the tokenizer, unless it takes some letter for another kind of character
                encoded = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
                ids = np.array(encoded.ids, "<u4")
                ends = np.flatnonzero(np.diff(np.array(encoded.word_ids), append=-1)) + 1
            if len(ends) == len(some):
                ends, raw = (ends * 4).tolist(), ids.tobytes()
                self.cache.update((w, raw[a:b]) for w, a, b in zip(some, [0, *ends], ends))
            else:
                left += some
        return left

    def _learn(self, words: set[str]) -> None:
        """Encode words that the cache lacks; marks after letters are a token run of their own."""
        marked = {
            w: stem for w in words
            if not w[-1].isalpha() and normalize("NFC", stem := w.rstrip(punctuation)).lower().isalpha()
        }
        plain = words.difference(marked).union(marked.values(), {w[len(stem) :] for w, stem in marked.items()})
        plain = plain.difference(self.cache)
        letters = [w for w in plain if w.isalpha()]
        other = list(plain.difference(letters))
        if self.latin_agrees:
            latin = [w for w in letters if (w.isascii() or max(w) < LATIN_END) and w == w.lower()]
            letters = list(set(letters).difference(latin)) + self._learn_letters(latin, latin=True)
        other += self._learn_letters(letters, latin=False)
        for first in range(0, len(other), 1024):
            some = other[first : first + 1024]
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.cache.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(some, encoded))
        self.cache.update((w, self.cache[stem] + self.cache[w[len(stem) :]]) for w, stem in marked.items())

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words, from the cache or else learnt."""
        found = list(map(self.cache.get, words))
        new = [k for k, ids in enumerate(found) if ids is None]
        if len(self.cache) + len(new) > CACHED_WORDS:  # words in use stay
            self.cache = {"": b""} | {w: ids for w, ids in zip(words, found) if ids is not None}
        self._learn({words[k] for k in new})
        for k in new:
            found[k] = self.cache[words[k]]
        return found

    def _word_ends(self, raw: np.ndarray) -> np.ndarray:
        """Where words end in UTF-8 text: at blanks and line ends, and between a Latin letter and a mark after it."""
        kind = BYTE_KINDS[raw]
        ends = kind == SPACE
        before_mark = np.flatnonzero(kind[1:] == MARK)
        last = kind[before_mark]
        ends[before_mark[last == LETTER]] = True
        wide = before_mark[last == WIDE]
        code = (raw[wide - 1].astype(np.int32) - 0xC0) * 64 + raw[wide] - 0x80  # of a character of two bytes
        ends[wide[np.isin(code, WIDE_LETTERS)]] = True
        return np.flatnonzero(ends)

    def __call__(self, batch: list[str]) -> list[bytes]:
        # Lower case first, so fewer words are distinct.  Left to the tokenizer are texts with
        # a sigma, whose lower case depends on its place, with a dotted capital I, whose lower
        # case is two characters, or with what may be a special token.
        lines = [(t if "\u03a3" in t or "\u0130" in t or "<|" in t else t.lower()).replace("\n", " ") for t in batch]
        raw = np.frombuffer("\n".join([*lines, ""]).encode(), np.uint8)
        ends = self._word_ends(raw)
        closing = raw[ends]
        spaces = (closing == 32) | (closing == 10)
        # Arrow finds the distinct words, so Python looks up each of them once, not at every place.
        offsets = np.concatenate([[0], ends + 1 - np.cumsum(spaces)])
        letters = raw[(raw != 32) & (raw != 10)]
        words = pa.Array.from_buffers(pa.large_string(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        words = words.dictionary_encode()
        found = self._ids(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        _, offsets, ids = pa.array(found, pa.large_binary()).take(words.indices).buffers()
        stops = np.frombuffer(offsets, np.int64)[np.flatnonzero(closing == 10) + 1].tolist()
        ids = memoryview(ids or b"")
        return [bytes(ids[a:b]) for a, b in zip([0, *stops], stops)]


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Write the ids of every whole text, ``end_id`` after each, to the new folder ``path``.

    ``tokenizer`` is the JSON definition of a tokenizer that drops white space.
    Columns: doc_id, n_tokens, file_part and part_start (place of the first id in
    its part), tokens.  A null or empty text has the end id alone; rows without a
    doc_id come first; rows that repeat a doc_id stand side by side.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_state(f"word_tokenizer_{hash(tokenizer)}", lambda: WordTokenizer(tokenizer))
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            _, offsets = text_buffer(batch.column(1))
            for first, last in row_blocks(offsets, 4 << 20):
                rows = batch.slice(first, last - first)
                ids = [x + end for x in encode([t or "" for t in rows.column(1).to_pylist()])]
                sizes = np.array([len(x) // 4 for x in ids])
                at = np.concatenate([[0], np.cumsum(sizes)])
                flat = pa.Array.from_buffers(pa.int32(), int(at[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(sizes, pa.int64()), pa.array(np.full(len(ids), part, np.int32)),
                     pa.array(start + at[:-1], pa.int64()), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), flat)],
                    names=["doc_id", "n_tokens", "file_part", "part_start", "tokens"],
                )
                start += int(at[-1])

    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "doc_id long, n_tokens long, file_part int, part_start long, tokens array<int>"
    ordered.mapInArrow(run, schema).write.options(**FILE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it), n_tokens, tokens."""
    files = spark.read.parquet(path)
    parts = files.groupBy("file_part").agg(F.sum("n_tokens").alias("size"))  # one row per file part
    before = Window.orderBy("file_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("file_part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return files.join(F.broadcast(bases), "file_part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "tokens"
    )


def with_crc32(stored: DataFrame) -> DataFrame:
    """``tokens`` replaced by ids_crc32, the CRC-32 of the ids as little-endian 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            flat = memoryview(np.ascontiguousarray(lists.flatten().to_numpy().astype("<u4", copy=False)))
            at = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
