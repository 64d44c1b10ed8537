"""Words of Arrow text columns as NumPy arrays: splitting, hashing and windows.

A word is a maximal run of characters other than the space and U+0009 to
U+000D.  Everything here works on whole column slices at once, so a task spends
nanoseconds per character and never builds one Python object per word.
Hashes have 64 bits and depend on the word's bytes alone: equal words hash
alike in every task, session and machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v = v * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    forth, back = np.full(n, _STEP), np.full(n, _BACK)
    forth[0] = back[0] = 1
    return np.cumprod(forth, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)


@dataclass
class Words:
    """The words of a text column: byte ranges in ``data``; row r has words ``first[r]`` to ``first[r + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def rows(self) -> Iterator[tuple[int, int]]:
        return zip(self.first[:-1].tolist(), self.first[1:].tolist())

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 * BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``limit`` bytes of text, or a single row.

    Memory then depends on the longest text, not on how many rows Spark packs into a batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each row begins and ends; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> Words:
    """Find the words of every row; a null text has none."""
    data, offsets = text_bytes(texts)
    inside = ~_SPACE[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts] = after[cuts - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def hash_words(words: Words, lower: bool = False) -> np.ndarray:
    """One hash per word; with ``lower``, A to Z count as a to z."""
    table = _BYTE_LOWER if lower else _BYTE
    starts, ends = words.starts, words.ends
    out, at = np.empty(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + BLOCK, side="right")))
        high = ends[to - 1]
        forth, back = _powers(max(BLOCK, int(high - low)))
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(table[words.data[low:high]] * forth[: high - low], out=sums[1:])
        a, b = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[b] - sums[a]) * back[a]
        at = to
    return mix(out)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive words, by its first word.

    Runs that would cross from one row into the next are included; callers
    take ``windows[a : b - size + 1]`` for the words a to b of a row.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total, factor = np.zeros(n, dtype=np.uint64), np.uint64(1)
    with np.errstate(over="ignore"):
        for j in range(size):
            total += hashes[j : j + n] * factor
            factor = factor * _STEP
    return mix(total)


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words that begins at one of ``starts``."""
    change = np.zeros(n + 1, dtype=np.int64)
    change[starts] += 1
    change[starts + size] -= 1
    return np.cumsum(change[:-1]) > 0


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order (a plain sort beats ``np.unique`` by far on 64-bit hashes)."""
    ordered = np.sort(values)
    keep = np.ones(len(ordered), dtype=bool)
    keep[1:] = ordered[1:] != ordered[:-1]
    return ordered[keep]


def repeated(values: np.ndarray) -> np.ndarray:
    """The positions whose value occurs at least twice in ``values``."""
    ordered = np.sort(values)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(0, dtype=np.int64)
    at = np.minimum(np.searchsorted(twice, values), len(twice) - 1)
    return np.flatnonzero(twice[at] == values)
