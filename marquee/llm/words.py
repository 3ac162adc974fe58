"""Words, lines and hashes of many texts at once, as flat NumPy arrays.

An Arrow string column already is one run of UTF-8 bytes with row offsets.
Separators are ASCII, so words can be cut on the bytes: every function here
works on whole batches and no text becomes a Python string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 250_000
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS = {}

# ASCII white space: tab, line feed, vertical tab, form feed, return, space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
# ASCII digits and letters, and every byte of a character beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[65:91] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True
LETTER_BYTES = WORD_BYTES.copy()
LETTER_BYTES[48:58] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base (or of its inverse) modulo 2**64."""
    table = _POWERS.get(inverse)
    if table is None or len(table) < n:
        factors = np.full(max(n, SLICE_BYTES), _BASE_INVERSE if inverse else _BASE, np.uint64)
        factors[0] = 1
        table = np.multiply.accumulate(factors)
        if n <= 4 * SLICE_BYTES:
            _POWERS[inverse] = table
    return table[:n]


@dataclass
class Texts:
    """Some rows of a text column: ``data`` holds their bytes, row ``i`` from ``rows[i]`` to ``rows[i + 1]``."""

    data: np.ndarray
    rows: np.ndarray

    def __len__(self) -> int:
        return len(self.rows) - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each row has."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.rows])

    def runs(self, inside: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of bytes flagged in ``inside``, never across rows: starts, ends, and the runs before each row.

        A run also ends before every position in ``cuts``.
        """
        n = len(self.data)
        edges = self.rows[(self.rows > 0) & (self.rows < n)]
        if cuts is not None:
            edges = np.concatenate([edges, cuts])
        after = np.zeros(n, bool)
        after[1:] = inside[:-1]
        after[edges] = False
        before = np.zeros(n, bool)
        before[:-1] = inside[1:]
        before[edges - 1] = False
        start = np.flatnonzero(inside & ~after)
        end = np.flatnonzero(inside & ~before) + 1
        return start, end, np.searchsorted(start, self.rows)

    def prefix_hash(self) -> np.ndarray:
        """Running polynomial hash of the bytes, for ``span_hash``."""
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * powers(len(self.data)), out=total[1:])
        return total

    def text(self, row: int) -> bytes:
        return self.data[self.rows[row]:self.rows[row + 1]].tobytes()


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``start``..``end``; equal spans hash alike wherever they stand."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix), inverse=True)[start])


def word_hash(word: str) -> int:
    """The hash ``span_hash`` gives this word."""
    data = np.frombuffer(word.encode(), np.uint8)
    prefix = Texts(data, np.array([0, len(data)])).prefix_hash()
    return int(span_hash(prefix, np.array([0]), np.array([len(data)]))[0])


def window_hash(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words that stay in one row, and the word each starts at."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + words[i:i + n]
    row_end = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(n) + width <= row_end)
    return mix(total[at]), at


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into runs of rows with about ``size`` bytes: first row, row after the last, texts.

    Null texts count as empty. A text is never split, however long it is.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, stop, Texts(data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop
