"""A trie of n-grams in compact levels: contexts, pointers to what follows them, and probabilities.

Contexts and pointers are rising numbers in Elias-Fano form: a few low bits of each number
are packed, and the rest is a bit list in which the n-th zero points to the numbers of the
n-th range. A search looks only at the few numbers of one range. What follows a context is
searched between its pointer and the next one only. Probabilities are quantised to 16 bits.
All levels lie in one memory mapping, whose pages go back to the system with the trie.
"""

from __future__ import annotations

import mmap
from dataclasses import dataclass

import numpy as np

_ONE = np.uint64(1)


def _bits(n: int) -> np.ndarray:
    return (_ONE << np.uint64(n)) - _ONE


@dataclass
class EliasFano:
    """Strictly growing numbers below ``universe``."""

    n: int
    shift: int
    low: np.ndarray  # ``shift`` bits of each number, packed
    high: np.ndarray  # for each range its numbers as ones, then a zero
    zeros: np.ndarray  # zeros before each 64 bits of ``high``

    @classmethod
    def of(cls, values: np.ndarray, universe: int) -> EliasFano:
        n = len(values)
        shift = max(0, (universe // max(n, 1)).bit_length() - 1)
        values = values.astype(np.uint64)
        bits = np.zeros(n * shift, np.uint8)
        for k in range(shift):
            bits[k::shift] = (values >> np.uint64(k)) & _ONE
        ranges = (values >> np.uint64(shift)).astype(np.int64)
        unary = np.zeros((universe >> shift) + n + 1, np.uint8)
        unary[ranges + np.arange(n)] = 1
        high = _words(unary)
        ones = np.bitwise_count(high).astype(np.int64)
        return cls(n, shift, np.append(_words(bits), np.uint64(0)), high, np.concatenate([[0], np.cumsum(64 - ones)]).astype(np.uint64))

    def _start(self, ranges: np.ndarray) -> np.ndarray:
        """How many numbers lie below each range: the ones before the zero that ends the range before."""
        k = np.maximum(ranges - 1, 0)
        block = np.searchsorted(self.zeros, k.astype(np.uint64), "right") - 1
        left = k - self.zeros[block].astype(np.int64)
        word, place = ~self.high[block], np.zeros(len(k), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):  # halve the part that holds the wanted zero
            inside = np.bitwise_count((word >> place) & _bits(width)).astype(np.int64)
            skip = left >= inside
            left -= np.where(skip, inside, 0)
            place += np.where(skip, np.uint64(width), np.uint64(0))
        return np.where(ranges > 0, block * 64 + place.astype(np.int64) - k, 0)

    def _low(self, at: np.ndarray) -> np.ndarray:
        if not self.shift:
            return np.zeros(len(at), np.uint64)
        bit = at.astype(np.uint64) * np.uint64(self.shift)
        word, place = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
        upper = np.where(place > 0, self.low[word + 1] << (np.uint64(64) - np.maximum(place, _ONE)), np.uint64(0))
        return ((self.low[word] >> place) | upper) & _bits(self.shift)

    def values(self, at: np.ndarray) -> np.ndarray:
        """The numbers at these places: the range of the n-th number is the zeros before the n-th one."""
        ones = np.arange(len(self.zeros), dtype=np.int64) * 64 - self.zeros.astype(np.int64)
        block = np.searchsorted(ones, at, "right") - 1
        left = at - ones[block]
        word, place = self.high[block], np.zeros(len(at), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):  # halve the part that holds the wanted one
            inside = np.bitwise_count((word >> place) & _bits(width)).astype(np.int64)
            skip = left >= inside
            left -= np.where(skip, inside, 0)
            place += np.where(skip, np.uint64(width), np.uint64(0))
        ranges = (block * 64 + place.astype(np.int64) - at).astype(np.uint64)
        return (ranges << np.uint64(self.shift) | self._low(at)).astype(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        if not self.n:
            return np.full(len(values), -1)
        ranges = values >> self.shift
        a, b = self._start(ranges), self._start(ranges + 1)
        wanted = values.astype(np.uint64) & _bits(self.shift)
        end = b.copy()
        while (open_ := a < b).any():
            middle = (a + b) // 2
            less = self._low(np.minimum(middle, self.n - 1)) < wanted
            a, b = np.where(open_ & less, middle + 1, a), np.where(open_ & ~less, middle, b)
        hit = (a < end) & (self._low(np.minimum(a, self.n - 1)) == wanted)
        return np.where(hit, a, -1)


def _words(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view("<u8")


# Steps of a quantised probability for each power of e, and the code of 0. Values are right to one part in 4000.
STEPS = 2048
NONE = 65535


def quantised(p: np.ndarray) -> np.ndarray:
    """16-bit codes of numbers from 0 to 1."""
    with np.errstate(divide="ignore"):
        return np.minimum(np.rint(-np.log(p) * STEPS), NONE).astype(np.uint16)


def restored(codes: np.ndarray) -> np.ndarray:
    return np.where(codes == NONE, 0.0, np.exp(codes / -float(STEPS)))


def _mapped(levels: list[np.ndarray]) -> list[np.ndarray]:
    """Copies of all levels in one anonymous memory mapping."""
    starts = np.cumsum([0, *(-(-level.nbytes // 8) * 8 for level in levels)])
    memory = mmap.mmap(-1, max(8, int(starts[-1])))
    out = [np.frombuffer(memory, level.dtype, len(level), int(at)) for level, at in zip(levels, starts, strict=False)]
    for new, level in zip(out, levels, strict=True):
        new[:] = level
    return out


@dataclass
class GramTrie:
    """The n-grams of some contexts: ``own`` is what an n-gram's count gives it, ``rest`` what its context leaves to shorter ones."""

    contexts: EliasFano
    starts: EliasFano  # first follower of each context, and the number of all
    followers: np.ndarray
    own: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, contexts: np.ndarray, followers: np.ndarray, counts: np.ndarray, weight: float, universe: int) -> GramTrie:
        """From n-grams sorted by context and follower; shorter n-grams count as ``weight`` further tokens of a context."""
        new = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1])[: len(contexts)])
        starts = np.append(new, len(contexts))
        total = np.add.reduceat(counts, new) + weight if len(new) else np.zeros(0)
        own = counts / np.repeat(total, np.diff(starts))
        pointers = EliasFano.of(starts, len(contexts) + 1)
        keys = EliasFano.of(contexts[new], universe)
        levels = [keys.low, keys.high, pointers.low, pointers.high, followers, quantised(own), quantised(weight / total)]
        keys.low, keys.high, pointers.low, pointers.high, *rest = _mapped(levels)
        return cls(keys, pointers, *rest)

    def find(self, contexts: np.ndarray, followers: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of ``rest`` for each context, and of ``own`` for each follower; ``of`` is the place of its context."""
        node = self.contexts.find(contexts)
        known = node >= 0
        rest = np.zeros(len(contexts), np.uint16)  # an unknown context leaves everything to shorter ones
        rest[known] = self.rest[node[known]]
        a, b = np.zeros(len(contexts), np.int64), np.zeros(len(contexts), np.int64)
        a[known], b[known] = self.starts.values(node[known]), self.starts.values(node[known] + 1)
        a, end = a[of], b[of]
        b = end.copy()
        most = len(self.followers) - 1
        while (open_ := a < b).any():
            middle = (a + b) // 2
            less = self.followers[np.minimum(middle, most)] < followers if most >= 0 else open_
            a, b = np.where(open_ & less, middle + 1, a), np.where(open_ & ~less, middle, b)
        own = np.full(len(followers), NONE, np.uint16)
        hit = np.flatnonzero(a < end)
        hit = hit[self.followers[a[hit]] == followers[hit]]
        own[hit] = self.own[a[hit]]
        return rest, own
