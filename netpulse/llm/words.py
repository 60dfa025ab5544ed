"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than the six ASCII white-space characters. Texts
arrive as Arrow string columns; their UTF-8 bytes are split and hashed without a
Python object per word, in blocks that hold a bounded number of bytes (or one
longer text).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

WORDS = np.ones(256, np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0
# Letters, digits and all non-ASCII characters apart from other signs.
TOKENS = WORDS * 2
TOKENS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that its powers have inverses modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]


class _Powers:
    """Powers of the hash base and of its inverse, made once and extended when a longer block arrives."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            inverse = pow(_BASE, -1, 1 << 64)
            self.up, self.down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
                                  for b in (_BASE, inverse))
        return self.up, self.down


_powers = _Powers()


def sums_of_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Order-sensitive 64-bit hash of values[start:end] for each pair of bounds."""
    up, down = _powers(len(values) + 1)
    total = np.empty(len(values) + 1, np.uint64)
    total[0] = 0
    np.cumsum(values * up[:len(values)], out=total[1:])
    return (total[ends] - total[starts]) * down[starts]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hash of the bytes data[start:end] for each pair of bounds; ``lower`` ignores the case of A-Z.

    Runs are in order and don't overlap. A bounded number of bytes is held as numbers at a time.
    """
    values, hashes, i = _LOWER_VALUES if lower else _VALUES, np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        first = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, first + BLOCK_BYTES, "right")))
        if ends[i] - first > BLOCK_BYTES:
            total = 0
            for at in range(first, int(ends[i]), BLOCK_BYTES):
                part = values[data[at:min(at + BLOCK_BYTES, int(ends[i]))]]
                total += int(sums_of_runs(part, np.array([0]), np.array([len(part)]))[0]) * pow(_BASE, at - first, 1 << 64)
            hashes[i] = total % (1 << 64)
        else:
            hashes[i:j] = sums_of_runs(values[data[first:ends[j - 1]]], starts[i:j] - first, ends[i:j] - first)
        i = j
    return mix(hashes)


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the bounds of its rows; a null counts as an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(bounds: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most ``size`` bytes each, or one longer row."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield row, end
        row = end


def with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches without rows whose ``doc_id`` is null."""
    for batch in batches:
        yield batch.filter(batch["doc_id"].is_valid()) if batch["doc_id"].null_count else batch


@dataclass
class Words:
    """The words of some texts: ``bounds[i]:bounds[i + 1]`` are the words of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and text of every run of ``size`` words within one text, in order."""
        counts = np.maximum(self.counts - size + 1, 0)
        text = np.repeat(np.arange(len(counts)), counts)
        before = np.cumsum(counts) - counts
        return np.arange(len(text)) - before[text] + self.bounds[:-1][text], text

    def window_hashes(self, firsts: np.ndarray, size: int) -> np.ndarray:
        return mix(sums_of_runs(self.hashes, firsts, firsts + size))


def split_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False, kinds: np.ndarray = WORDS) -> Words:
    """Split the texts ``data[bounds[i]:bounds[i + 1]]`` into runs of bytes of one kind, leaving out kind 0.

    ``lower`` makes hashes ignore the case of A-Z.
    """
    data = data[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    kind = kinds[data]
    inside = kind > 0
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    changes = kind[1:] != kind[:-1]
    first, last = inside.copy(), inside.copy()
    first[1:] &= changes
    last[:-1] &= changes
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, starts, ends, run_hashes(data, starts, ends, lower), np.searchsorted(starts, bounds))


def word_blocks(column: pa.Array, lower: bool = False, kinds: np.ndarray = WORDS) -> Iterator[tuple[int, int, Words]]:
    """The words of a string column, by ranges of rows."""
    data, bounds = string_bytes(column)
    for row, end in blocks(bounds):
        yield row, end, split_words(data, bounds[row:end + 1], lower, kinds)


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i, 0 where empty."""
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]
