"""Exact counters for n-grams of word ids, held as counting quotient filters.

An n-gram's ids are packed into as few bits as they need, and these are permuted
by a Feistel network, which can be undone.  The first bits of the result, the
quotient, say where an entry lies: they are not stored, only how many entries
each quotient has, in about two bits an entry.  The bits after them, the
remainder, are stored in full, so nothing is lost and the ids can be read back.
Filters that are sorted this way are merged by sorting their entries together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from busdensity.llm.words import BASE, mix

#: Most bits of all ids of an n-gram.
MOST_BITS = 126
SCHEMA = "bucket long, quotient_bits int, runs binary, remainders binary, counts binary, large binary"


def _mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


@dataclass(frozen=True)
class Grams:
    """Packing of ``n`` ids of ``bits`` bits into two halves of ``half`` bits each, and back."""
    n: int
    bits: int

    @property
    def half(self) -> int:
        return -(-self.n * self.bits // 2)

    def _rounds(self, left: np.ndarray, right: np.ndarray, order: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        for k in order:
            if k % 2:
                right = right ^ (mix(left + np.uint64(k)) & _mask(self.half))
            else:
                left = left ^ (mix(right + np.uint64(k)) & _mask(self.half))
        return left, right

    def pack(self, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The permuted halves of the n-grams that start at the places ``at``."""
        high, low = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
        bits = np.uint64(self.bits)
        for k in range(self.n):
            high = high << bits | low >> np.uint64(64 - self.bits)
            low = low << bits | ids[at + k].astype(np.uint64)
        half = np.uint64(self.half)
        left = (low >> half | high << np.uint64(64 - self.half)) & _mask(self.half)
        return self._rounds(left, low & _mask(self.half), (2, 3, 4, 5))

    def unpack(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of each n-gram, a row each."""
        left, right = self._rounds(left, right, (5, 4, 3, 2))
        low = right | left << np.uint64(self.half)
        high = left >> np.uint64(64 - self.half)
        ids, bits = np.zeros((len(left), self.n), np.int32), np.uint64(self.bits)
        for k in reversed(range(self.n)):
            ids[:, k] = (low & _mask(self.bits)).astype(np.int32)
            low = low >> bits | high << np.uint64(64 - self.bits)
            high = high >> bits
        return ids

    def summed(self, left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entries in order, equal ones added up."""
        if 2 * self.half <= 64:
            key = left << np.uint64(self.half) | right
            order = np.argsort(key, kind="stable")
        else:
            order = np.lexsort((right, left))
        left, right = left[order], right[order]
        first = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])])[:len(left)])
        return left[first], right[first], np.add.reduceat(counts[order], first) if len(first) else counts

    def filters(self, left: np.ndarray, right: np.ndarray, counts: np.ndarray, bucket_bits: int) -> dict[str, list]:
        """One filter for each range of quotients, as rows of ``SCHEMA``; entries come in order."""
        bucket_bits = min(bucket_bits, self.half)
        quotient_bits = min(self.half, max(bucket_bits, int(np.log2(len(left) + 1))))
        rest, slots = self.half - quotient_bits, 1 << quotient_bits - bucket_bits
        bucket = (left >> np.uint64(self.half - bucket_bits)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])[:len(left)])
        rows = {name.split()[0]: [] for name in SCHEMA.split(", ")}
        for a, b in zip(starts, np.append(starts[1:], len(left)), strict=True):
            quotient = (left[a:b] >> np.uint64(rest)).astype(np.int64) - bucket[a] * slots
            runs = np.ones(b - a + slots, bool)  # a one for each entry, a zero after each quotient's
            runs[np.cumsum(np.bincount(quotient, minlength=slots)) + np.arange(slots)] = False
            parts = [left[a:b] & _mask(rest), right[a:b]]
            widths = [-(-rest // 8), -(-self.half // 8)]
            remainders = [x.view(np.uint8).reshape(-1, 8)[:, :w] for x, w in zip(parts, widths, strict=True)]
            own = counts[a:b]
            for name, x in zip(rows, (int(bucket[a]), quotient_bits, np.packbits(runs).tobytes(), np.concatenate(remainders, 1).tobytes(),
                                      np.minimum(own, 255).astype(np.uint8).tobytes(), own[own >= 255].astype("<i8").tobytes()), strict=True):
                rows[name].append(x)
        return rows

    def entries(self, row: dict, bucket_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What a filter holds: (left, right, counts)."""
        bucket_bits, quotient_bits = min(bucket_bits, self.half), row["quotient_bits"]
        rest, slots = self.half - quotient_bits, 1 << quotient_bits - bucket_bits
        counts = np.frombuffer(row["counts"], np.uint8).astype(np.int64)
        counts[counts == 255] = np.frombuffer(row["large"], "<i8")
        runs = np.unpackbits(np.frombuffer(row["runs"], np.uint8), count=len(counts) + slots).astype(bool)
        quotient = np.flatnonzero(runs) - np.arange(len(counts)) + row["bucket"] * slots
        widths = [-(-rest // 8), -(-self.half // 8)]
        remainders = np.frombuffer(row["remainders"], np.uint8).reshape(len(counts), sum(widths))
        parts = np.zeros((2, len(counts), 8), np.uint8)
        parts[0, :, :widths[0]], parts[1, :, :widths[1]] = remainders[:, :widths[0]], remainders[:, widths[0]:]
        left, right = parts.reshape(2, -1).view(np.uint64)
        return left | quotient.astype(np.uint64) << np.uint64(rest), right, counts


def hashed(columns: list[np.ndarray]) -> np.ndarray:
    """A hash for the n-grams whose k-th ids are in the k-th column."""
    total = columns[0].astype(np.uint64)
    for ids in columns[1:]:
        total = total * np.uint64(BASE) + ids.astype(np.uint64)
    return mix(total)
