"""Elias-Fano coded sorted numbers with vectorised successor search."""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 19  # numbers coded at once; a multiple of 64, so that every block begins with a new word


def _shifted(values: np.ndarray, by: np.ndarray, left: bool) -> np.ndarray:
    return values << by.astype(np.uint64) if left else values >> by.astype(np.uint64)


class Monotone:
    """A sorted sequence of distinct numbers below 2**63.

    The lower bits of each number are packed as they are, the rest in unary: one bit per
    number and one per bucket of equal upper parts. A directory holds the number of
    zeros before each word of 64 bits. The arrays may be memory-mapped.
    """

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.low, self.high, self.zeros = (np.asarray(arrays[name]) for name in ("low", "high", "zeros"))
        self.width, self.n, self.buckets = map(int, arrays["size"])

    @staticmethod
    def encode(values: np.ndarray) -> dict[str, np.ndarray]:
        """The arrays of a sorted array of distinct non-negative numbers."""
        n = len(values)
        width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        buckets = (int(values[-1]) >> width) + 1 if n else 0
        flags = np.zeros(-(-(n + buckets + 1) // 64) * 64, dtype=bool)
        low = np.zeros(n * width // 64 + 2, dtype=np.uint64)
        for start in range(0, n, BLOCK):
            part = values[start:start + BLOCK].astype(np.uint64)
            flags[(part >> np.uint64(width)).astype(np.int64) + np.arange(start, start + len(part))] = True
            packed = Monotone._packed(part & np.uint64((1 << width) - 1), width)
            low[start * width // 64:][:len(packed)] = packed
        high = np.packbits(flags, bitorder="little").view(np.uint64)
        zeros = np.cumsum(64 - np.bitwise_count(high).astype(np.int64))
        return {"low": low, "high": high, "zeros": np.concatenate([[0], zeros[:-1]]), "size": np.array([width, n, buckets], dtype=np.int64)}

    @staticmethod
    def _packed(low: np.ndarray, width: int) -> np.ndarray:
        out = np.zeros(len(low) * width // 64 + 2, dtype=np.uint64)
        if width and len(low):
            at = np.arange(len(low)) * width
            word, shift = at >> 6, at & 63
            first = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[first]] = np.bitwise_or.reduceat(_shifted(low, shift, left=True), first)
            last = np.append(first[1:], len(low)) - 1  # only the last number of a word can reach into the next
            out[word[last] + 1] |= _shifted(low[last] >> np.uint64(1), 63 - shift[last], left=False)
        return out

    def _low(self, at: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(at), dtype=np.int64)
        at = at * self.width
        word, shift = at >> 6, at & 63
        out = _shifted(self.low[word], shift, left=False) | _shifted(self.low[word + 1] << np.uint64(1), 63 - shift, left=True)
        return (out & np.uint64((1 << self.width) - 1)).astype(np.int64)

    def values(self) -> np.ndarray:
        """All numbers."""
        ones = np.flatnonzero(np.unpackbits(self.high.view(np.uint8), bitorder="little"))
        return self._low(np.arange(self.n)) | (ones - np.arange(self.n)) << self.width

    def _zero(self, number: np.ndarray) -> np.ndarray:
        """Position of the given zeros in the upper part."""
        word = np.searchsorted(self.zeros, number, side="right") - 1
        left, free = number - self.zeros[word], ~self.high[word]
        # Halve the word until one bit is left: skip the lower half if it has too few zeros.
        at, left = np.zeros(len(left), dtype=np.uint8), left.astype(np.uint8)
        for step in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(free & np.uint64((1 << step) - 1))
            skip = (left >= below).view(np.uint8)
            left -= below * skip
            skip *= np.uint8(step)
            at += skip
            free >>= skip
        return (word << 6) + at

    def _bucket(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first number in each of the given buckets, and how many it has."""
        at = np.where(number > 0, self._zero(np.maximum(number - 1, 0)) + 1, 0)
        word, shift = at >> 6, at & 63
        ahead = _shifted(self.high[word], shift, left=False)
        size = np.bitwise_count(ahead & ~(ahead + np.uint64(1))).astype(np.int64)  # the ones up to the next zero
        over = np.flatnonzero(size == 64 - shift)  # they may go on in the next word
        size[over] = self._zero(number[over]) - at[over]
        return at - number, size

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Index of each wanted number, or -1."""
        wanted, back = np.unique(wanted, return_inverse=True)
        return self.find_ascending(wanted)[back]

    def find_ascending(self, wanted: np.ndarray) -> np.ndarray:
        """``find`` for numbers in ascending order, whose searches stay near each other in memory.
        The successor search in a number's bucket ends on another one if the number is not held."""
        out = np.full(len(wanted), -1, dtype=np.int64)
        begin, stop = np.searchsorted(wanted, [0, self.buckets << self.width])
        wanted = wanted[begin:stop]
        if not len(wanted):
            return out
        bucket, low = wanted >> self.width, wanted & ((1 << self.width) - 1)
        first, size = self._bucket(bucket)
        own = np.flatnonzero(size)
        first, size, low = first[own], size[own], low[own]
        active = np.flatnonzero(size > 1)
        while len(active):  # keep the half that begins with the last number not above the wanted one
            half = size[active] >> 1
            upper = self._low(first[active] + half) <= low[active]
            first[active] += half * upper
            size[active] = np.where(upper, size[active] - half, half)
            active = active[size[active] > 1]
        held = self._low(first) == low
        out[begin + own[held]] = first[held]
        return out
