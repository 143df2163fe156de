"""Whole texts as streams of word hashes, computed with numpy over Arrow columns.

A word is a run of bytes other than the six ASCII white-space characters.  All
helpers treat a null text as an empty one and never look at a prefix only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space that separates words, and a word, as regular expressions.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_STEP = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_SLICE_BYTES = 1 << 19
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        step = _STEP if kind == "up" else pow(_STEP, -1, 2**64)
        table = np.full(max(n, _SLICE_BYTES * 2), step, np.uint64)
        table[0] = 1
        _powers[kind] = np.multiply.accumulate(table)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def rolling(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values (one per possible start)."""
    n = len(values)
    if n < size:
        return np.empty(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power("up", n), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * _power("down", n - size + 1))


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts and ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _hash_slice(data: np.ndarray, offsets: np.ndarray, values: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    solid = np.zeros(len(data) + 1, bool)
    np.logical_not(between[data], out=solid[:-1])
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    cuts = offsets[:-1]
    begins[cuts] = solid[cuts]
    ends[:-1] &= ~solid[1:]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = solid[last]
    first, after = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power("up", len(data)), out=sums[1:])
    hashes = mix((sums[after] - sums[first]) * _power("down", len(data))[first])
    return hashes, np.diff(np.searchsorted(first, offsets))


def word_hashes(column, fold_case: bool = False, marks: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of words of each text.

    ``fold_case`` reads A-Z as a-z.  Without ``marks``, ASCII punctuation separates words too.
    """
    data, offsets = text_bytes(column)
    values = _FOLDED if fold_case else _VALUES
    hashes, counts, row = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while row < len(offsets) - 1:  # slices that fit the processor's cache
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _SLICE_BYTES, "right")) - 1)
        part = offsets[row:end + 1]
        h, c = _hash_slice(data[part[0]:part[-1]], part - part[0], values, _IS_SPACE if marks else _IS_MARK)
        hashes.append(h)
        counts.append(c)
        row = end
    return np.concatenate(hashes), np.concatenate(counts)


def room(counts: np.ndarray) -> np.ndarray:
    """For each word, how many words its text has from there to its end."""
    return np.repeat(np.cumsum(counts), counts) - np.arange(counts.sum())


def slices(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most_bytes`` of text (or a single row)."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        row = 0
        while row < len(sizes):
            before = sizes[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
            yield batch.slice(row, end - row)
            row = end
