"""Word shingles of Arrow text columns, hashed with whole-array numpy operations.

A text's shingle set holds the distinct hashes of its runs of five words. A text of one
to four words has a single shingle, its whole word sequence; a text without words has none.
"""

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

from jobsift.session import ship_by_value

ship_by_value(__name__)

SHINGLE_WORDS = 5
# Bytes of text hashed at once; a longer text is taken alone.
WINDOW = 1 << 21
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
WEIGHTS = np.random.default_rng(11).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


Batches = Iterator[pa.RecordBatch]


def tidy(task: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``task`` that gives freed memory back at its end; Spark keeps Python workers for later stages."""

    @wraps(task)
    def run(batches: Batches) -> Batches:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        # Only the GNU library has this call.
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run


def byte_values(separators: bytes, seed: int = 5) -> np.ndarray:
    """A random value for each byte, 0 for separators, the same for A-Z as for a-z."""
    values = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


# Words end at white space only, or at any ASCII character that is no letter or digit.
SPACED = byte_values(b" \t\n\v\f\r")
ALPHANUMERIC = byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; NULL counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data, offsets


def row_windows(offsets: np.ndarray, size: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` bytes together, at least one row each."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, rows)
        first = min(last, rows)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class ShingleHasher:
    """Hashes the shingles of texts; ``values`` says which bytes make words."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.up = self.down = np.empty(0, np.uint64)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash of every word, for each row the number of words before it, and where words begin."""
        if len(data) >= len(self.up):
            self.up, self.down = _powers(BASE, len(data)), _powers(INVERSE, len(data))
        value = self.values[data]
        inside = value != 0
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edge = offsets[(offsets > 0) & (offsets < len(data))]
        first[edge], last[edge - 1] = inside[edge], inside[edge - 1]
        begin, end = np.flatnonzero(first), np.flatnonzero(last)
        total = np.cumsum(value * self.up[: len(data)], dtype=np.uint64)
        before = np.where(begin > 0, total[begin - 1], 0).astype(np.uint64)
        hashes = mix((total[end] - before) * self.down[begin] + (end - begin).astype(np.uint64))
        return hashes, np.searchsorted(begin, offsets), begin

    def shingles(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every shingle in text order, and for each row the number before it."""
        words, at, _ = self.words(data, offsets)
        counts = np.diff(at)
        padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
        n = len(words)
        row = np.repeat(np.arange(len(counts)), counts)
        left = at[1:][row] - np.arange(n)  # words from here to the row's end
        total = np.zeros(n, np.uint64)
        for k in range(SHINGLE_WORDS):
            total += np.where(left > k, padded[k : k + n] * WEIGHTS[k], np.uint64(k))
        keep = (left >= SHINGLE_WORDS) | (left == counts[row])
        made = np.where(counts > 0, np.maximum(1, counts - SHINGLE_WORDS + 1), 0)
        return mix(total[keep]), np.concatenate([[0], np.cumsum(made)])


def shingle_rows(column: pa.Array, hasher: ShingleHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each window of rows: its first row, its shingle hashes, and where each row's begin."""
    data, offsets = text_bytes(column)
    for first, last in row_windows(offsets):
        own = offsets[first : last + 1]
        hashes, at = hasher.shingles(data[own[0] : own[-1]], own - own[0])
        yield first, hashes, at
