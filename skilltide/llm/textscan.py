"""Vectorised scans over Arrow text columns: words, lines and hashes of any slice.

A column is cut into blocks of bounded size and each block is scanned as one byte array, so
the cost per text is a few numpy passes instead of a Python loop over its words. A single
text longer than a block is scanned whole, in a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

NEWLINE = 10
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer of SplitMix64: spreads every input bit over the whole 64-bit result."""
    with np.errstate(over="ignore"):
        x = np.asarray(x, dtype=np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


_BASE = 0x2545F4914F6CDD1D
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = mix(np.arange(256))
_powers = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        with np.errstate(over="ignore"):
            table = np.full(max(n, 1 << 16), base, dtype=np.uint64)
            table[0] = 1
            table = np.cumprod(table, dtype=np.uint64)
        _powers[base] = table
    return table[:n]


class SliceHasher:
    """Hashes any slice of a sequence in constant time, wherever the slice lies.

    It keeps prefix sums of ``value * base**i`` modulo 2**64; the base is odd, so a slice's
    sum can be shifted back to position 0 by the inverse power.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        with np.errstate(over="ignore"):
            self._sums = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(values * _power_table(_BASE, n), out=self._sums[1:])
        self._inverse = _power_table(_INVERSE_BASE, n + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mix((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))

    def joined(self, start: np.ndarray, end: np.ndarray, start2: np.ndarray, end2: np.ndarray) -> np.ndarray:
        """Hash of a slice followed by a second slice that lies behind it."""
        with np.errstate(over="ignore"):
            front = (self._sums[end] - self._sums[start]) * self._inverse[start]
            back = (self._sums[end2] - self._sums[start2]) * self._inverse[start2 - (end - start)]
            return mix(front + back + (end - start + end2 - start2).astype(np.uint64))


class TextBlock:
    """The texts of one block as bytes, each followed by a newline; null texts are empty."""

    def __init__(self, texts: pa.Array):
        wide = pa.large_string()
        filled = pc.fill_null(texts.cast(wide), pa.scalar("", wide))
        joined = pc.binary_join_element_wise(filled, pa.scalar("", wide), pa.scalar("\n", wide))
        offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64)[joined.offset : joined.offset + len(joined) + 1]
        buffer = joined.buffers()[2]
        data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]
        self.n_texts = len(texts)

    def text_of(self, position: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.bounds, position, side="right") - 1

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Number of set flags, one per byte, in each text."""
        total = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of bytes other than space and \\t to \\r."""
        inside = ~_SPACE[self.data]
        edge = np.flatnonzero(np.diff(inside, prepend=False))
        return edge[0::2], edge[1::2]

    def hasher(self, data: np.ndarray | None = None) -> SliceHasher:
        return SliceHasher(_BYTE_VALUES[self.data if data is None else data])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and all else unchanged."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * 32


def windows(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word, and hash, of each run of ``size`` words within one text."""
    first = np.arange(max(0, len(hashes) - size + 1))
    first = first[text[first] == text[first + size - 1]]
    return first, SliceHasher(hashes)(first, first + size)


def blocks(batch: pa.RecordBatch, column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part's texts hold ``max_bytes`` at most, or one text.

    Of a column of number lists, each number counts as four bytes.
    """
    values = batch.column(column)
    lengths = pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type) else pc.binary_length(values)
    lengths = pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths.astype(np.int64))
    start = 0
    while start < len(lengths):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow list column whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
