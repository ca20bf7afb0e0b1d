"""Words of text columns as NumPy arrays, for functions that run on Arrow
batches.

A batch is cut into pieces of a bounded number of bytes (or one document, if
that is longer), and each piece is handled as one byte array, so the cost per
document is that of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

#: Odd factor of the polynomial hashes and its inverse modulo 2**64.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)

_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS: dict[int, np.ndarray] = {}

_ALL = np.arange(256)
#: Bytes of words that consist of digits, letters and non-ASCII characters
#: (after lower-casing A-Z), and of words between ASCII white space.
PLAIN = ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x61) & (_ALL <= 0x7A)) | (_ALL >= 0x80)
SPACED = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))
_LOWER = np.where((_ALL >= 0x41) & (_ALL <= 0x5A), _ALL + 32, _ALL).astype(np.uint8)


def powers(factor: int, n: int) -> np.ndarray:
    """``factor ** 0 .. n`` modulo 2**64, at least ``n + 1`` of them."""
    if factor not in _POWERS or len(_POWERS[factor]) <= n:
        steps = np.full(max(n + 1, PIECE_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        _POWERS[factor] = np.multiply.accumulate(steps)
    return _POWERS[factor]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Rolling:
    """Hashes of any slices of a byte array."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers(_FACTOR, n)[:n], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        top = int(start.max(initial=0))
        return mix((self.sums[end] - self.sums[start]) * powers(_INVERSE, top)[start] + (end - start).astype(np.uint64))

    def each(self, width: int) -> np.ndarray:
        """Of all slices of ``width`` bytes, by start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * powers(_INVERSE, n)[:n])


class Piece:
    """Some documents of a batch: ``data`` holds their bytes one after another,
    ``bounds`` where each begins and ends, ``rows`` their places in the batch."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, rows: slice):
        self.data, self.bounds, self.rows = data, bounds, rows
        self.n = len(bounds) - 1

    def lower(self) -> Piece:
        return Piece(_LOWER[self.data], self.bounds, self.rows)

    def spans(self, part_of_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and for each document the number of
        words before it (one entry more than documents)."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = part_of_word[self.data]
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edge = self.bounds[1:-1]
        edge = edge[(edge > 0) & (edge < len(self.data))]
        begins[edge] = inside[1:-1][edge]
        ends[edge - 1] = inside[1:-1][edge - 1]
        start = np.flatnonzero(begins)
        return start, np.flatnonzero(ends) + 1, np.searchsorted(start, self.bounds)


def bytes_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column and the offsets of its rows; null is
    empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2] if len(column) else None
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def pieces(column: pa.Array | pa.ChunkedArray, most: int = PIECE_BYTES) -> Iterator[Piece]:
    """The rows of a string column in pieces of up to ``most`` bytes, or one row."""
    data, offsets = bytes_of(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        end = min(end, n)
        yield Piece(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], slice(row, end))
        row = end


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a document, and the
    document of each.  ``words``: word hashes; ``first``: as from ``spans``.

    A document of fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(first)
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    doc = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(runs) - runs, runs) + first[:-1][doc]
    end = first[1:][doc]
    out = np.zeros(len(doc), np.uint64)
    for i in range(width):
        out = mix(out * np.uint64(_FACTOR) + np.where(at + i < end, words[np.minimum(at + i, len(words) - 1)], np.uint64(7))) if len(doc) else out
    return out, doc
