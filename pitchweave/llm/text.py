"""Words, word hashes and word windows of whole Arrow batches of texts, in NumPy.

A word is a run of characters other than the six ASCII white-space characters. The
functions work on the UTF-8 bytes of a batch at once, so a task spends no time per word
in Python, and memory follows the batch rather than the partition. A null text has no
words. Hashes are 64-bit and depend on the bytes alone: every task, executor and run
gives the same hash to the same words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes whose hashes are worked out at once, and bytes of text in one batch: both bound memory.
HASH_BYTES = 1 << 14
BATCH_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_ODD = 0x9E3779B97F4A7C13


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers; a bijection."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_INVERSE = pow(_ODD, -1, 1 << 64)
_UP, _DOWN = _powers(_ODD, HASH_BYTES + 1), _powers(_INVERSE, HASH_BYTES + 1)
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for every span, by differences of one running polynomial sum."""
    n = len(codes) + 1
    up, back = (_UP, _DOWN) if n <= len(_UP) else (_powers(_ODD, n), _powers(_INVERSE, n))
    sums = np.zeros(n, np.uint64)
    np.cumsum(codes * up[: n - 1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a batch of texts; words ``first[d]`` to ``first[d + 1]`` belong to text ``d``."""

    data: np.ndarray  # UTF-8 bytes of all texts
    bounds: np.ndarray  # byte offset of each text, and the end
    starts: np.ndarray  # byte offset of each word
    ends: np.ndarray
    first: np.ndarray  # number of the first word of each text, and the word count

    def hashes(self, lower: bool = False) -> np.ndarray:
        """64-bit hash of each word; with ``lower``, A-Z count as a-z."""
        return self.spans(self.starts, self.ends, lower)

    def spans(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit hash of each byte span; spans are in order and don't overlap."""
        codes = _LOWER_CODES if lower else _BYTE_CODES
        out = np.empty(len(starts), np.uint64)
        i = 0
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(ends, starts[i] + HASH_BYTES, "right")))
            a = starts[i]
            out[i:j] = span_hashes(codes[self.data[a : ends[j - 1]]], starts[i:j] - a, ends[i:j] - a)
            i = j
        return out


def batch_words(texts: pa.Array) -> Words:
    """Find the words of an Arrow array of strings."""
    data, bounds = utf8(texts)
    solid = ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] = solid[inner]
    stops = solid.copy()
    stops[:-1] &= ~solid[1:]
    stops[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(begins)
    return Words(data, bounds, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and where each begins; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each place on; none for the last ``n - 1`` places.

    Windows may cross from one text into the next: callers leave those out.
    """
    out = np.empty(max(0, len(words) - n + 1), np.uint64)
    step = max(n, HASH_BYTES - n)
    for i in range(0, len(out), step):
        starts = np.arange(min(step, len(out) - i))
        out[i : i + step] = span_hashes(words[i : i + step + n - 1], starts, starts + n)
    return out


def release_memory() -> None:
    """Give memory that is no longer needed back to the system, as a worker or driver process stays for later work."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def small_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds up to ``most`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = utf8(batch.column(column))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + most, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j
    release_memory()
