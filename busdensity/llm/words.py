"""Words of whole Arrow text columns as NumPy arrays of hashes.

Texts are read as one run of UTF-8 bytes, a block of about a megabyte at a
time, so memory stays bounded for any length of text, and no Python object is
made for a word.  A word's hash is a 64-bit polynomial over a fixed random
value for each byte, mixed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: What is not a digit, an ASCII letter or part of a character beyond ASCII.
MARKS = np.array([not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b > 127) for b in range(256)])
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_LOWER = _VALUES[_FOLD]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP = _powers(BASE, BLOCK + 1)
_DOWN = _powers(pow(BASE, -1, 1 << 64), BLOCK + 1)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset where each text starts; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at


def text_runs(offsets: np.ndarray, size: int = 4 * BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``size`` bytes together, one text at least."""
    at, n = 0, len(offsets) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, end
        at = end


def word_end(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray, at: int) -> int:
    """Where the word that reaches ``at`` ends: at the next gap or the end of its text."""
    stop = int(offsets[np.searchsorted(offsets, at)])
    for start in range(at, stop, BLOCK):
        blank = np.flatnonzero(gaps[data[start:min(start + BLOCK, stop)]])
        if len(blank):
            return start + int(blank[0])
    return stop


def words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACES, fold: bool = False):
    """(hashes, starts, ends, first) of the words in consecutive texts.

    ``gaps`` tells for every byte value whether it separates words; ``fold``
    hashes A-Z as a-z.  ``first`` has the index of each text's first word, and
    the number of words at its end.  No word runs across two texts.
    """
    values, found, at, stop = (_LOWER if fold else _VALUES), [], int(offsets[0]), int(offsets[-1])
    while at < stop:
        end = min(at + BLOCK, stop)
        if end < stop:
            inner = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end, "right")]
            blanks = np.flatnonzero(gaps[data[at:end]])
            cut = max(int(inner[-1]) if len(inner) else at, at + int(blanks[-1]) + 1 if len(blanks) else at)
            end = cut if cut > at else word_end(data, offsets, gaps, end)
        block = data[at:end]
        inside = ~gaps[block]
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        finishes[:-1] &= ~inside[1:]
        edges = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end, "left")] - at
        begins[edges] = inside[edges]
        finishes[edges - 1] = inside[edges - 1]
        s, e = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        up, down = (_UP, _DOWN) if end - at <= BLOCK else (
            _powers(BASE, end - at + 1), _powers(pow(BASE, -1, 1 << 64), end - at + 1))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(values[block] * up[:len(block)], out=sums[1:])
        found.append((mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)), s + at, e + at))
        at = end
    if not found:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64)
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive hashes, by the index of its first."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:count].copy()
    for k in range(1, n):
        total *= np.uint64(BASE)
        total += hashes[k:k + count]
    return mix(total)


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct runs of ``n`` words; a shorter text is one run, a text without words none."""
    return np.unique(grams(hashes, min(n, len(hashes)))) if len(hashes) else hashes
