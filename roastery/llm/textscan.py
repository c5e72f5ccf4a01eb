"""Words of an Arrow text column with 64-bit hashes, computed on whole byte buffers.

Text operators that must run in Python workers use these helpers instead of a
Python loop over words: a byte table says which bytes belong to a word (and
what they fold to), and a rolling polynomial hash gives every word, or its
first bytes, a position-independent hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; it bounds the working memory, not the length of a text.
BLOCK_BYTES = 1 << 20
#: Bytes of text that an operator takes from an Arrow batch at a time.
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def space_separated() -> np.ndarray:
    """Byte table of words between ASCII white space, with A-Z lower-cased."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 1  # a NUL byte is a word byte; 0 marks separators
    table[65:91] += 32
    table[[0x20, *range(0x09, 0x0E)]] = 0
    return table


def letters_only() -> np.ndarray:
    """Byte table of words made of ASCII letters (lower-cased) and any non-ASCII characters."""
    table = np.zeros(256, dtype=np.uint8)
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


@dataclass
class Words:
    """Words of a text column in order: the row of each, its byte range in ``data`` and its hash."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    hash: np.ndarray
    stem: np.ndarray | None
    data: np.ndarray
    n_rows: int

    def bounds(self) -> np.ndarray:
        """Where each row's words begin; one more entry than rows."""
        return np.searchsorted(self.row, np.arange(self.n_rows + 1))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each row begins; a null row is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if starts else np.zeros(1, np.int64)
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), starts


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that cover the column, each of at most ``limit`` bytes of text or one row."""
    starts, low = text_buffers(column)[1], 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + limit, "right")) - 1)
        yield low, min(high, len(column))
        low = high


def _cut(data: np.ndarray, starts: np.ndarray, table: np.ndarray, low: int, high: int) -> int:
    """The end of a block from ``low`` of about ``high - low`` bytes that splits no word."""
    gaps = np.flatnonzero(table[data[low:high]] == 0)
    row = int(starts[np.searchsorted(starts, high, "right") - 1])
    best = max(low + int(gaps[-1]) + 1 if len(gaps) else low, row)
    if best > low:
        return best
    end = int(starts[np.searchsorted(starts, high, "right")])
    gaps = np.flatnonzero(table[data[high:end]] == 0)
    return high + int(gaps[0]) if len(gaps) else end


def words_of(column: pa.Array, table: np.ndarray, stem_bytes: int = 0) -> Words:
    """Every word of every row. ``stem_bytes`` also hashes the first bytes of each word."""
    data, starts = text_buffers(column)
    parts, low, end = [], int(starts[0]), int(starts[-1])
    while low < end:
        high = min(low + BLOCK_BYTES, end)
        if high < end:
            high = _cut(data, starts, table, low, high)
        up, down = _power_tables(high - low + 1)
        folded = table[data[low:high]]
        inside = folded != 0
        first = np.zeros(high - low + 1, dtype=bool)
        first[starts[np.searchsorted(starts, low) : np.searchsorted(starts, high)] - low] = True
        first[-1] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | first[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | first[1:-1]
        begin, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[folded] * up[: high - low], out=sums[1:])
        hashes = mix((sums[stop] - sums[begin]) * down[begin])
        stems = mix((sums[np.minimum(stop, begin + stem_bytes)] - sums[begin]) * down[begin]) if stem_bytes else None
        parts.append((begin + low, stop + low, hashes, stems))
        low = high
    none = np.zeros(0, np.int64)
    begin, stop = (np.concatenate([p[k] for p in parts]) if parts else none for k in (0, 1))
    hashes = np.concatenate([p[2] for p in parts]) if parts else none.astype(np.uint64)
    stems = (np.concatenate([p[3] for p in parts]) if parts else none.astype(np.uint64)) if stem_bytes else None
    return Words(np.searchsorted(starts, begin, "right") - 1, begin, stop, hashes, stems, data, len(column))


def run_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)
