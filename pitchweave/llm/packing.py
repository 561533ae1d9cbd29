"""Packing of tokenised documents into as few sequences of a fixed length as possible.

Only the number of pieces of each length matters to the packing, and there are at most
as many lengths as a sequence has tokens. So the driver solves the packing over this
histogram, however many documents there are: a linear program over configurations (which
lengths share a sequence) is approximated by multiplicative weights. Each step prices the
lengths that are still short of cover and finds, by dynamic programming, the most valuable
configurations with them. Full ones are rounded up as far as there are pieces; the program
is then solved again for what is left. The last pieces are packed largest first. If packing
everything largest first needs fewer sequences, as it may with few pieces, that plan is
taken. Spark then numbers the pieces of each length and looks up each one's place.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchweave.llm.store import received, saved, shared
from pitchweave.llm.text import batch_words, release_memory, small_batches
from pitchweave.operators.ranking import bucket_bits, numbered

END = 0
# The program is solved so many times, each time in so many steps over what rounding left; a step adds so many configurations.
PASSES, STEPS, COLUMNS = 6, 40, 32
# Words encoded in one call, encoded words that a task remembers and bytes of text encoded at once: these bound its memory.
ENCODE_WORDS = 512
REMEMBERED_WORDS = 250_000
ENCODE_BYTES = 512 << 10


def _fillings(values: np.ndarray, capacity: int) -> np.ndarray:
    """For each amount of room a length of the most valuable content; ``values[k]`` is length ``k``'s."""
    best, took = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        gains = best[room - 1 :: -1] + values[1 : room + 1]
        took[room] = gains.argmax() + 1
        best[room] = gains[took[room] - 1]
    return took


def _shape(took: np.ndarray, values: np.ndarray, capacity: int, first: int = 0) -> np.ndarray:
    """How often each length occurs in the best configuration, which holds ``first`` if given."""
    out, room = [first], capacity - first
    while room > 0:
        if values[took[room]] > 0:  # otherwise this much room stays empty
            out.append(took[room])
        room -= took[room]
    shape = np.bincount(out, minlength=capacity + 1)
    shape[0] = 0
    return shape


def best_configuration(values: np.ndarray, capacity: int) -> np.ndarray:
    """The lengths, with repeats, of greatest total value that fit."""
    return _shape(_fillings(values, capacity), values, capacity)


def _program(counts: np.ndarray, capacity: int, steps: int) -> list[tuple[np.ndarray, float]]:
    """Configurations and the fractional use of each, as multiplicative weights find them."""
    wanted = counts.astype(float)
    asked = wanted > 0
    cover = np.zeros(capacity + 1)
    used: dict[bytes, float] = {}
    # Slightly more for a long piece than for short ones of the same length: those close gaps later.
    sizes = (np.arange(capacity + 1) / capacity) ** 1.05
    for _ in range(steps):
        # Lengths covered less than others gain weight.
        weight = np.where(asked, np.exp(-8 * (cover - cover[asked].min())), 0)
        values = np.where(asked, sizes * (1 + weight), 0)
        took = _fillings(values, capacity)
        short = np.argsort(-weight * (1 + sizes), kind="stable")[:COLUMNS]
        for length in short[asked[short]]:
            shape = np.minimum(_shape(took, values, capacity, length), counts)
            held = shape > 0
            amount = (wanted[held] / shape[held]).min() / 8
            cover[held] += amount * shape[held] / wanted[held]
            used[shape.tobytes()] = used.get(shape.tobytes(), 0) + amount
    scale = max(1.0, cover[asked].mean())
    return [(np.frombuffer(key, counts.dtype), amount / scale) for key, amount in used.items()]


def configurations(counts: np.ndarray, capacity: int, *, passes: int = PASSES, steps: int = STEPS) -> list[tuple[np.ndarray, int]]:
    """Configurations and how many sequences use each; together they hold exactly ``counts`` pieces per length."""
    rounded: list[tuple[np.ndarray, int]] = []
    left = counts.copy()
    best = _largest_first(counts, capacity)
    needed = lambda plan: sum(times for _, times in plan)
    for _ in range(passes if counts.any() else 0):
        found = [x for x in _program(left, capacity, steps) if x[0] @ np.arange(capacity + 1) == capacity]
        for shape, amount in sorted(found, key=lambda x: -np.flatnonzero(x[0])[-1]):
            held = shape > 0
            times = min(int(np.ceil(amount)), int((left[held] // shape[held]).min()))
            if times:
                rounded.append((shape, times))
                left = left - times * shape
        plan = rounded + _largest_first(left, capacity)
        if needed(plan) <= needed(best):
            best = plan
        if not found or not left.any():
            break
    return best


def _largest_first(left: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Pack the remaining pieces: the largest, then always the largest that fits; equal sequences at once."""
    out = []
    left = left.copy()
    while left.any():
        shape, room = np.zeros_like(left), capacity
        while room and len(fits := np.flatnonzero(left[: room + 1] > shape[: room + 1])):
            size = fits[-1]
            more = min(room // size, left[size] - shape[size])
            shape[size] += more
            room -= more * size
        held = shape > 0
        times = int((left[held] // shape[held]).min())
        out.append((shape, times))
        left -= times * shape
    return out


@dataclass
class Places:
    """Where the pieces of each length go: runs of ranks, sorted by length and first rank."""

    keys: np.ndarray  # length and first rank of a run
    sequence: np.ndarray  # first sequence of the run
    each: np.ndarray  # pieces of this length in one sequence
    offset: np.ndarray  # where they begin in it

    @classmethod
    def of(cls, plan: list[tuple[np.ndarray, int]], capacity: int) -> Places:
        rows, taken, sequence = [], np.zeros(capacity + 1, np.int64), 0
        for shape, times in plan:
            offset = 0
            for size in np.flatnonzero(shape):
                rows.append((size << 44 | taken[size], sequence, shape[size], offset))
                taken[size] += times * shape[size]
                offset += size * shape[size]
            sequence += times
        return cls(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the piece with this rank (from 0) among those of its length."""
        keys = length << 44 | rank
        run = np.searchsorted(self.keys, keys, "right") - 1
        k = keys - self.keys[run]
        return self.sequence[run] + k // self.each[run], self.offset[run] + k % self.each[run] * length


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Token ids of whole batches by a tokenizer that never joins words, so each needs to be encoded only once.

    Capitals count: special tokens are known only as they are written.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self._forget()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """Made where texts are encoded: it takes much memory, which whoever only sends the encoder can do without."""
        return Tokenizer.from_str(self.definition)

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begins, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        sizes, ids = [np.zeros(0, np.int64)], [self.ids]
        for i in range(0, len(words), ENCODE_WORDS):
            some = words[i : i + ENCODE_WORDS]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            begins = np.cumsum([0, *(len(w) + 1 for w in some)])
            word = np.searchsorted(begins, np.array([a for a, _ in found.offsets], np.int64), "right") - 1
            sizes.append(np.bincount(word, minlength=len(some)))
            ids.append(np.array(found.ids, np.uint32))
        sizes = np.concatenate(sizes)
        begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.known, self.begins = known[order], begins[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text followed by ``END``, and where each text begins."""
        words = batch_words(texts)
        distinct, sample, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        data = words.data.tobytes()
        spans = zip(words.starts[sample[new]].tolist(), words.ends[sample[new]].tolist(), strict=True)
        self._learn(distinct[new], [data[a:b].decode() for a, b in spans])
        at = np.searchsorted(self.known, distinct)[place]
        sizes = self.sizes[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.begins[at] - before[:-1], sizes) + np.arange(before[-1])]
        ends = before[words.first[1:]]
        return np.insert(ids, ends, END), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])


def _pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    with open(tokenizer, encoding="utf-8") as f:
        sent = shared(docs.sparkSession, WordEncoder(f.read()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = received(sent)  # with the words that earlier tasks of this worker have encoded
        for batch in small_batches(batches, most=ENCODE_BYTES):
            ids, bounds = encoder.encode(batch.column("text"))
            sizes = np.diff(bounds)
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[doc] - start, capacity)
            data = memoryview(ids.astype("<u4").tobytes())
            first = (bounds[doc] + start).tolist()
            crc = [zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(first, length.tolist(), strict=True)]
            new = [pa.array(x, t) for x, t in ((piece, pa.int32()), (start, pa.int64()), (length, pa.int64()), (crc, pa.int64()))]
            ids_of = batch.column("doc_id").take(pa.array(doc))
            yield pa.RecordBatch.from_arrays([ids_of, *new], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    found = docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")
    return saved(found.withColumn("row", F.monotonically_increasing_id()), "packing")


def pack(docs: DataFrame, *, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Each document's pieces with the sequence and offset they go to.

    A text becomes its token ids and one ``END``. Only a longer one is cut, into pieces of
    ``capacity`` ids and a rest. Returns ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` (of the piece's ids as little-endian 32-bit numbers), ``sequence_id`` and
    ``offset``. A null text counts as empty, which is one ``END``; repeated rows and null
    ids are packed like others. Other columns are not used.
    """
    pieces = _pieces(docs, tokenizer or default_tokenizer(), capacity)
    counts = np.zeros(capacity + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[r["length"]] = r["count"]
    total, counts[capacity] = int(counts.sum()), 0  # full pieces need no company
    sent = shared(docs.sparkSession, Places.of(configurations(counts, capacity), capacity))
    release_memory()  # the plan's configurations, which would otherwise stay with the Spark driver

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = received(sent)
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = places.find(length, rank - 1)
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence), pa.array(offset)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    # Buckets of a length keep a common length from being numbered in one task.
    bits = bucket_bits(total) - 6
    rest = pieces.where(F.col("length") < capacity).withColumn("_bucket", F.pmod(F.xxhash64("row"), F.lit(1 << bits)))
    ranked = numbered(rest, ["length"], [F.col("_bucket")], [F.col("row")], out="rank", offsets_bounded=True)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    full = pieces.where(F.col("length") == capacity)
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(place, schema).union(
        full.select("doc_id", "piece", "start", "length", "ids_crc32", -1 - F.col("row"), F.lit(0).cast("long"))
    )
