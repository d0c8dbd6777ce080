"""Array kernels over the UTF-8 bytes of many texts at once.

A record batch is cut into slices of a few megabytes; all words, n-grams or
windows of a slice are then hashed in a handful of NumPy calls instead of a
Python loop over rows.  Hashes are polynomial prefix sums modulo 2**64, so the
hash of any byte range costs one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

# A distinct odd 64-bit value for each byte.
BYTE_VALUES = (np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.int64).astype(U64) << U64(1)) | U64(1)

# Word bytes: ASCII letters and digits, and every byte of a longer UTF-8 sequence.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_powers = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(max(n, SLICE_BYTES + 1), U64(base))
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (all operations wrap)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields the first row, the runs' bytes and the rows' offsets into them.
    Null texts count as empty; a longer text makes a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), n)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


class RangeHash:
    """Hashes of any byte ranges of one slice."""

    def __init__(self, data: np.ndarray):
        up, self._down = _power_table(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, U64)
        np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._down[start])

    def grams(self, n: int) -> np.ndarray:
        """Hashes of all ``n``-byte strings, by start."""
        count = max(0, len(self._sums) - n)
        return mixed((self._sums[n:] - self._sums[:count]) * self._down[:count])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each word of a slice; words never cross rows."""
    inside = WORD_BYTES[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    start = np.flatnonzero(inside & (~before | fresh[:-1]))
    end = np.flatnonzero(inside & (~after | fresh[1:])) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


def shingles(data: np.ndarray, offsets: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words and their rows, in order of rows.

    A text of fewer words has one shingle, all its words; a text without words
    has none.
    """
    start, end, row = words(data, offsets)
    if not len(start):
        return np.zeros(0, U64), np.zeros(0, np.int64)
    word = RangeHash(data)(start, end)
    per_row = np.bincount(row, minlength=len(offsets) - 1)
    first = np.concatenate(([0], np.cumsum(per_row)[:-1]))
    hashes, rows = [], []
    for size in range(1, n + 1):
        if size < n:
            at = first[per_row == size]
        else:
            at = np.flatnonzero(row[:-n + 1 or None] == row[n - 1:]) if len(row) >= n else np.zeros(0, np.int64)
        if len(at):
            total = np.zeros(len(at), U64)
            for k in range(size):
                total = mixed(total + word[at + k])
            hashes.append(total)
            rows.append(row[at])
    hashes, rows = np.concatenate(hashes), np.concatenate(rows)
    order = np.argsort(rows, kind="stable")
    return hashes[order], rows[order]
