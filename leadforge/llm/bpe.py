"""Byte-level BPE encoding and decoding over whole texts, batch by batch.

Arrow cuts a batch of texts into words and finds the distinct ones, so the split
pattern and the merges run once for each of them, however often it occurs.

Pieces of text that are not tokens themselves are laid out as padded matrices of
byte tokens, one matrix per length class.  In each round every row merges its
leftmost pair of least rank, so all rows of a matrix shrink by one column.  Ranks
of pairs come from an open-addressing hash table, looked up for the two new pairs
of each row only.  Rows without a mergeable pair leave the matrix.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.functions._shipping import ship_by_value
from leadforge.llm.tables import texts
from leadforge.llm.worker import row_blocks, text_buffer, worker_state

ship_by_value(__name__)

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.int32(2**31 - 1)
WIDTHS = (8, 12, 16, 24, 32, 64, 128, 256)  # length classes; longer pieces merge through a heap
BLANK_IN_SPACE = r"[\pZ\pC] [\pZ\pC]"  # a blank with white space (or a control character) on both sides


class PairRanks:
    """Ranks of token pairs that join to a token, in a hash table with linear probing."""

    def __init__(self, vocabulary: dict[bytes, int]):
        pairs = [
            (left << 32 | right, rank)
            for token, rank in vocabulary.items()
            for k in range(1, len(token))
            if (left := vocabulary.get(token[:k])) is not None and (right := vocabulary.get(token[k:])) is not None
        ]
        self.bits = max(4, len(pairs).bit_length() + 2)
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int32)
        keys, ranks = (np.array(x) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
        slot = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slot] == -1)
            taken = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[taken]], self.ranks[slot[taken]] = keys[taken], ranks[taken]
            left = np.delete(np.arange(len(keys)), taken)
            keys, ranks, slot = keys[left], ranks[left], (slot[left] + 1) & (1 << self.bits) - 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; ``NO_RANK`` where a side is missing (-1) or the pair is no token."""
        keys = left.astype(np.int64) << 32 | np.maximum(right, 0).astype(np.int64)
        slot = self._slot(keys)
        found = np.where(self.keys[slot] == keys, self.ranks[slot], NO_RANK)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (1 << self.bits) - 1
            there = self.keys[slot[open_]]
            hit = there == keys[open_]
            found[open_[hit]] = self.ranks[slot[open_[hit]]]
            open_ = open_[~hit & (there != -1)]
        found[(left < 0) | (right < 0)] = NO_RANK
        return found


class ByteBpe:
    """A vocabulary of byte strings with their ranks, as encoder and decoder."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.vocabulary = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.pair_ranks = PairRanks(self.vocabulary)
        self.byte_token = np.array([self.vocabulary[bytes([b])] for b in range(256)], np.int32)
        self.pieces = regex.compile(pattern).findall
        tokens = [b""] * (max(self.vocabulary.values()) + 1)
        for token, rank in self.vocabulary.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())  # each at its rank

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Token ids of each piece."""
        raw, starts = text_buffer(pieces)
        sizes = np.diff(starts)
        whole = pc.index_in(pieces.cast(pa.binary()), value_set=self.tokens).fill_null(-1).to_numpy()
        done, counts, ids = [], [], []

        def finish(rows: np.ndarray, tokens: np.ndarray) -> None:
            kept = tokens >= 0
            done.append(rows)
            counts.append(kept.sum(1))
            ids.append(tokens[kept])

        finish(np.flatnonzero(whole >= 0), whole[whole >= 0, None])
        for low, high in zip((0, *WIDTHS), WIDTHS):
            rows = np.flatnonzero((whole < 0) & (sizes > low) & (sizes <= high))
            if not len(rows):
                continue
            inside = np.arange(high) < sizes[rows, None]
            at = np.where(inside, starts[rows, None] + np.arange(high), 0)
            tokens = np.where(inside, self.byte_token[raw[at]], -1)
            ranks = self.pair_ranks(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(rows), -1)
            while len(rows):
                at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
                every = np.arange(len(rows))
                best = ranks[every, at] if ranks.shape[1] else np.full(len(rows), NO_RANK)
                going = best != NO_RANK
                if not going.all():
                    finish(rows[~going], tokens[~going])
                    rows, tokens, ranks, at, best = (x[going] for x in (rows, tokens, ranks, at, best))
                    every = np.arange(len(rows))
                    if not len(rows):
                        break
                tokens[every, at] = best
                column = np.arange(tokens.shape[1] - 1)
                tokens = np.where(column <= at[:, None], tokens[:, :-1], tokens[:, 1:])
                ranks = np.where(column[:-1] < at[:, None], ranks[:, :-1], ranks[:, 1:])
                before = np.flatnonzero(at > 0)
                ranks[before, at[before] - 1] = self.pair_ranks(tokens[before, at[before] - 1], best[before])
                after = np.flatnonzero(at < tokens.shape[1] - 1)
                ranks[after, at[after]] = self.pair_ranks(best[after], tokens[after, at[after] + 1])
        for k in np.flatnonzero((whole < 0) & (sizes > WIDTHS[-1])):
            finish(np.array([k]), self._merge_long(raw[starts[k] : starts[k + 1]].tobytes())[None])
        ends = np.cumsum(np.concatenate([[0], *counts])).astype(np.int32)
        merged = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32()))
        return merged.take(pa.array(np.argsort(np.concatenate(done))))

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece: a heap of pairs over a linked list."""
        import heapq

        token = self.byte_token[np.frombuffer(piece, np.uint8)].tolist()
        n = len(token)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        text_end = list(range(1, n + 1))
        rank_of = self.vocabulary.get

        def offer(k: int) -> None:
            if k >= 0 and after[k] < n and (rank := rank_of(piece[k : text_end[after[k]]])) is not None:
                heapq.heappush(heap, (rank, k, text_end[k], text_end[after[k]]))

        heap: list[tuple[int, int, int, int]] = []
        for k in range(n - 1):
            offer(k)
        while heap:
            rank, k, middle, end = heapq.heappop(heap)
            if token[k] < 0 or text_end[k] != middle or after[k] >= n or text_end[after[k]] != end:
                continue
            gone = after[k]
            token[k], token[gone], text_end[k], after[k] = rank, -1, end, after[gone]
            if after[k] < n:
                before[after[k]] = k
            offer(before[k])
            offer(k)
        return np.array([t for t in token if t >= 0], np.int32)

    def _split(self, words: pa.Array) -> pa.ListArray:
        """The pieces of each word, by the split pattern."""
        words = words.to_numpy(zero_copy_only=False).tolist()
        return pa.array(map(self.pieces, words), pa.list_(pa.string()), size=len(words))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; a null text has none."""
        return _ids_of_parts(_words(texts), lambda words: _ids_of_parts(self._split(words), self.merge))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each row of ids stands for."""
        ends = np.cumsum(np.concatenate([[0], ids.value_lengths().to_numpy()])).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), self.tokens.take(ids.flatten())), b"")


def _ids_of_parts(parts: pa.ListArray, ids_of: Callable[[pa.Array], pa.ListArray]) -> pa.ListArray:
    """The ids of each row's parts, one after the other; ``ids_of`` gets every distinct part once."""
    distinct = parts.values.dictionary_encode()
    ids = ids_of(distinct.dictionary).take(distinct.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)


def _words(texts: pa.Array) -> pa.ListArray:
    """Each text cut before its blanks, where a piece always starts.

    It does not where white space stands on both sides of a blank; a text with such
    a place, as in indented lines, stays whole.
    """
    texts = texts.cast(pa.string()).fill_null("")
    uncut = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32)), texts)
    cut = pc.if_else(pc.match_substring_regex(texts, BLANK_IN_SPACE), uncut, pc.split_pattern(texts, " "))
    after_blank = np.ones(len(cut.values), bool)
    after_blank[cut.offsets.to_numpy()[:-1]] = False
    words = pc.if_else(pa.array(after_blank), pc.binary_join_element_wise("", cut.values, " "), cut.values)
    return pa.ListArray.from_arrays(cut.offsets, words)


def _coder(rank_file: bytes, pattern: str) -> ByteBpe:
    return worker_state(f"byte_bpe_{hash((rank_file, pattern))}", lambda: ByteBpe(rank_file, pattern))


def _encoded(bpe: ByteBpe, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """(doc_id, ids) of a batch of (doc_id, text), in parts of about 4 MB of text."""
    _, offsets = text_buffer(batch.column(1))
    for first, last in row_blocks(offsets, 4 << 20):
        rows = batch.slice(first, last - first)
        yield pa.RecordBatch.from_arrays([rows.column(0), bpe.encode(rows.column(1))], names=["doc_id", "ids"])


def _decoded(bpe: ByteBpe, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """(doc_id, ids, decoded) of a batch of (doc_id, ids)."""
    for first in range(0, batch.num_rows, 500):
        part = batch.slice(first, 500)
        yield pa.RecordBatch.from_arrays([*part.columns, bpe.decode(part.column(1))], names=["doc_id", "ids", "decoded"])


def encode(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, ids array<int>) for every row of ``docs``, whole texts, no special tokens.

    ``rank_file`` is the content of a rank file (one base64 token and its rank a
    line).  A null or empty text has no ids; repeated rows are encoded each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _coder(rank_file, pattern)
        for batch in batches:
            yield from _encoded(bpe, batch)

    return texts(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``encoded(doc_id, ids)`` with ``decoded``, the bytes that the ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _coder(rank_file, SPLIT_PATTERN)
        for batch in batches:
            yield from _decoded(bpe, batch)

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def encode_and_decode(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``decode`` of ``encode``, in one Python task instead of two side by side."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _coder(rank_file, SPLIT_PATTERN)
        for batch in batches:
            for encoded in _encoded(bpe, batch):
                yield from _decoded(bpe, encoded)

    return texts(docs).mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per document: number of tokens and SHA-256 of the ids and of the text decoded from them."""
    return encode_and_decode(docs, rank_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
