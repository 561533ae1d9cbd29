"""A modified Kneser-Ney model over the bytes of a text, held in sorted hash arrays.

A key holds 24 bits of a language's hash and up to five bytes of text, so one set of
arrays serves all languages. Each order has one sorted array of keys with the logarithm
of their interpolated probability, and one of contexts with their back-off weight.

A model may be split into parts by the language and the two bytes before the last one:
all that the probability of an n-gram depends on then lies in one part. Discounts and
n-grams of one or two bytes are worked out from all parts, so any number of parts gives
the same probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

ORDER = 5
# N-grams fall into so many groups, which are dealt to the parts of a model.
GROUPS = 4093
_BYTE = np.uint64(8)


def byte_keys(data: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """The key of the ``ORDER`` bytes from each place on; ``languages`` gives the hash of each place's text."""
    n = max(0, len(data) - ORDER + 1)
    keys = languages[:n] & np.uint64(0xFFFFFF)
    for k in range(ORDER):
        keys = keys << _BYTE | data[k : k + n]
    return keys


def _last(keys: np.ndarray, k: int) -> np.ndarray:
    """The same language with the last ``k`` bytes only."""
    return keys >> np.uint64(40) << np.uint64(40) | keys & np.uint64((1 << 8 * k) - 1)


def _context(keys: np.ndarray) -> np.ndarray:
    """The same language without the last byte."""
    return keys >> np.uint64(40) << np.uint64(40) | (keys & np.uint64((1 << 40) - 1)) >> _BYTE


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key would stand in a sorted array, and whether it is there."""
    at = np.searchsorted(known, wanted)
    hit = at < len(known)
    hit[hit] = known[at[hit]] == wanted[hit]
    return at, hit


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of the model that holds each n-gram of the highest order."""
    before_last = keys >> np.uint64(40) << np.uint64(16) | keys >> _BYTE & np.uint64(0xFFFF)
    return before_last % np.uint64(GROUPS) % np.uint64(parts)


def _tally(counts: np.ndarray) -> np.ndarray:
    """How many n-grams have a count of 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype(float)


def _discounts(n: np.ndarray) -> np.ndarray:
    """What is taken off a count of 1, 2, and 3 or more, from how many n-grams have few counts."""
    if not n.all():
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.05, k - 0.05) for k in (1, 2, 3))])


def _orders(keys: np.ndarray, counts: np.ndarray, lowest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """N-grams with their counts, highest order first; lower orders count the different bytes that precede an n-gram."""
    order = np.argsort(keys)
    grams = [(keys[order], counts[order].astype(np.int64))]
    for k in range(ORDER - 1, lowest - 1, -1):
        grams.append(np.unique(_last(grams[-1][0], k), return_counts=True))
    return grams


def _add_level(levels: list, keys: np.ndarray, counts: np.ndarray, discounts: np.ndarray) -> None:
    """Append the next higher order to ``levels``."""
    off = discounts[np.minimum(counts, 3)]
    contexts, place = np.unique(_context(keys), return_inverse=True)
    total = np.bincount(place, counts)
    weight = np.bincount(place, off) / total
    lower = np.exp(levels[-1][1][np.searchsorted(levels[-1][0], _last(keys, len(levels)))]) if levels else 1 / 256
    p = (counts - off) / total[place] + weight[place] * lower
    levels.append((keys, np.log(p).astype(np.float32), contexts, np.log(weight).astype(np.float32)))


def fit_parts(load: Callable[[int], tuple[np.ndarray, np.ndarray]], parts: int) -> Iterator[list]:
    """The levels of each part of a model; ``load`` gives a part's distinct keys of the highest order and their counts.

    One part at a time is held, besides the n-grams of two bytes. With several parts, each is loaded twice.
    """
    tallies, pairs, times = np.zeros((ORDER + 1, 4)), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for i in range(parts):
        grams = _orders(*load(i), lowest=2)
        for k, (_, counts) in zip(range(ORDER, 2, -1), grams):
            tallies[k] += _tally(counts)
        # Parts share pairs, but never the byte before a pair.
        pairs, place = np.unique(np.concatenate([pairs, grams[-1][0]]), return_inverse=True)
        times = np.bincount(place, np.concatenate([times, grams[-1][1]])).astype(np.int64)
    low: list = []
    for keys, counts in (np.unique(_last(pairs, 1), return_counts=True), (pairs, times)):
        _add_level(low, keys, counts, _discounts(_tally(counts)))
    for i in range(parts):
        levels = list(low)
        for keys, counts in reversed(grams[:-1] if parts == 1 else _orders(*load(i), lowest=3)):
            _add_level(levels, keys, counts, _discounts(tallies[len(levels) + 1]))
        yield levels


@dataclass
class KneserNey:
    """Per order, lowest first: keys, their log-probabilities, contexts, their log back-off weights."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, keys: np.ndarray, counts: np.ndarray) -> KneserNey:
        """From the distinct keys of the highest order and how often each occurs."""
        return cls(next(fit_parts(lambda _: (keys, counts), 1)))

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Natural logarithm of the last byte's probability after the others, for each key."""
        out = np.zeros(len(keys), np.float32)
        left = np.arange(len(keys))
        for k in range(ORDER, 0, -1):
            known, p, contexts, weight = self.levels[k - 1]
            wanted = _last(keys[left], k)
            at, hit = _find(known, wanted)
            out[left[hit]] += p[at[hit]]
            left, wanted = left[~hit], _context(wanted[~hit])
            if not len(left):
                return out
            at, hit = _find(contexts, wanted)
            out[left[hit]] += weight[at[hit]]
        out[left] -= np.log(256)
        return out
