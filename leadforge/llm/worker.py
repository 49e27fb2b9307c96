"""What the operators' Python tasks share: state that outlives a task, Arrow text columns, word hashes.

Functions are shipped to Python workers by value, so their module's globals
last for one task only.  Workers themselves are reused.  ``worker_state`` keeps
tables that are costly to build (vocabularies, permutations, word caches) for
the life of the worker.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from leadforge.functions._shipping import ship_by_value

ship_by_value(__name__)

BLOCK_BYTES = 1 << 18


def worker_state(name: str, make: Callable[[], object]):
    """The worker's object of this name, made at its first use.

    The last two used stay, so a worker that served several operators holds the tables
    of the latest only.
    """
    holder = sys.modules.setdefault("leadforge_worker_state", types.ModuleType("leadforge_worker_state"))
    kept = holder.__dict__.setdefault("kept", {})
    if name in kept:
        kept[name] = kept.pop(name)
    else:
        while len(kept) > 1:
            del kept[next(iter(kept))]
        kept[name] = make()
    return kept[name]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each row's offsets into them; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def row_blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class WordHasher:
    """64-bit hashes of all words of a block of texts at once.

    A word is a run of bytes that ``is_word`` admits, A-Z taken as a-z unless
    ``exact`` is set.  Its hash is a polynomial in a random odd number over a random number per byte, so that
    words are told apart by differences of one running sum.
    """

    def __init__(self, is_word: np.ndarray, seed: int = 20_011, exact: bool = False):
        rng = np.random.default_rng(seed)
        self.is_word = is_word
        self.value = rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
        if not exact:
            self.value[65:91] = self.value[97:123]
        self.base = int(rng.integers(1 << 40, 1 << 62)) | 1
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reach(self, n: int) -> None:
        if len(self.powers) < n:
            n = max(n, BLOCK_BYTES + 1)
            step = lambda b: np.multiply.accumulate(np.concatenate([[1], np.full(n - 1, b)]).astype(np.uint64))
            self.powers, self.inverses = step(self.base), step(pow(self.base, -1, 1 << 64))

    def __call__(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(hash, start byte, end byte) of each word, and each row's first word with the total at the end."""
        inside = np.zeros(len(raw) + 2, bool)
        inside[1:-1] = self.is_word[raw]
        edge = inside[1:] != inside[:-1]
        starts, ends = edge & inside[1:], edge & inside[:-1]
        cut = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(raw))]
        cut = cut[inside[cut] & inside[cut + 1]]  # a row's last word must not run on into the next row
        starts[cut] = ends[cut] = True
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        self._reach(len(raw) + 1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(self.value[raw] * self.powers[: len(raw)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts]), starts, ends, np.searchsorted(starts, offsets)


def non_space_bytes() -> np.ndarray:
    """Bytes of words that white space (blank, tab to carriage return) parts."""
    table = np.ones(256, bool)
    table[[32, 9, 10, 11, 12, 13]] = False
    return table
