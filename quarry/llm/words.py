"""Words of Arrow text columns, split and hashed a batch at a time.

The operators that need every word of a corpus work on the UTF-8 bytes of
whole Arrow batches with numpy, so no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed with one table of powers; the tables then stay in the CPU cache.
_BLOCK = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_tables: dict[str, np.ndarray] = {}


def _lower_case() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    return table


# Byte -> the same byte with A-Z in lower case.
LOWER = _lower_case()

# Digits, ASCII letters and every byte of a non-ASCII character form words.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[ord("0"):ord("9") + 1] = True
WORD_BYTES[ord("A"):ord("Z") + 1] = True
WORD_BYTES[ord("a"):ord("z") + 1] = True
WORD_BYTES[128:] = True

# All bytes but ASCII white space, for words that keep their punctuation.
DARK_BYTES = np.ones(256, dtype=bool)
DARK_BYTES[[0x20, *range(0x09, 0x0E)]] = False


def release_memory() -> None:
    """Return the memory of finished batches to the system.  Python workers
    live on between tasks and would keep it beside the executor's heap."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the ``n + 1`` row boundaries in
    them; a null text is empty."""
    release_memory()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and bounds[-1] else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def row_slices(bounds: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of at most ``limit`` bytes, one row at least."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray,
               word_bytes: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of every word; no word crosses a row boundary."""
    inside = word_bytes[data]
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begin, stop = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    stop[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begin[cuts] = inside[cuts]
    stop[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begin), np.flatnonzero(stop) + 1


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    if len(_tables.get("up", ())) < length:
        size = max(length, _BLOCK)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _tables[name] = np.cumprod(table, dtype=np.uint64)
    return _tables["up"], _tables["down"]


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word with A-Z in lower case.

    Prefix sums of a polynomial give the hash of any span as a difference,
    so the cost is per byte and does not depend on the number of words.
    """
    if "codes" not in _tables:
        codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
        _tables["codes"] = codes[LOWER]
    codes = _tables["codes"]
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(int(np.searchsorted(ends, low + _BLOCK, "right")), first + 1)
        high = ends[last - 1]
        up, down = _powers(int(high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * up[:high - low], out=sums[1:])
        begin = starts[first:last] - low
        out[first:last] = (sums[ends[first:last] - low] - sums[begin]) * down[begin]
        first = last
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def hashed_rows(column: pa.Array, limit: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, word hashes, word boundaries of the rows)`` for
    runs of rows holding at most ``limit`` bytes."""
    data, bounds = text_bytes(column)
    for first, last in row_slices(bounds, limit):
        part = data[bounds[first]:bounds[last]]
        cuts = bounds[first:last + 1] - bounds[first]
        starts, ends = word_spans(part, cuts)
        yield first, last, hash_words(part, starts, ends), np.searchsorted(starts, cuts)
