"""Mining of collocations: phrases whose words occur together far more often than apart.

Phrases are counted by fingerprint, never as text. Prefix polynomials over the word hashes
of a batch give the Rabin-Karp fingerprint of every phrase at once. Rare phrases, by far the
most, are sieved out before anything is shuffled: a table of a fixed size counts all phrases
by hash range, and a phrase can't be frequent in a range that isn't. Single words, which are
few beside the phrases, leave the table to these. Words and pairs come first; longer phrases
count only where all their pairs are frequent.

What is left is added up by fingerprint, with a pointer to one occurrence. Each occurrence
also has a second, independent hash. Where one fingerprint has two of these, different
phrases collide, and their occurrences are counted again by text. Only frequent phrases are
written out, from the texts that the pointers name.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchweave.llm import sketches
from pitchweave.llm.store import saved
from pitchweave.llm.text import Words, batch_words, mix, small_batches, utf8, windows

# Hash ranges of the sieve (counters of two bytes), bits of a table of keys, and counters in a block.
SIEVE_BITS = 24
TABLE_BITS = 27
BLOCK = 1 << 16
# Rows that a task adds up before it sends them on.
HELD_ROWS = 1 << 20
MOST = 65535

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?\n\v\f\r"]] = True
# A-Z become a-z; what ends a piece of text also separates words.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[_BREAKS] = 32


@dataclass
class Phrases:
    """The words of a batch and which of them follow each other within a piece of text."""

    words: Words
    hashes: np.ndarray
    text: np.ndarray  # text of each word
    follows: np.ndarray  # whether the next word belongs to the same piece
    language: np.ndarray  # hash of each text's language

    @classmethod
    def of(cls, texts: pa.Array, language: np.ndarray) -> Phrases:
        data, bounds = utf8(texts)
        plain = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(_PLAIN[data])])
        words = batch_words(plain)
        text = np.repeat(np.arange(len(texts)), np.diff(words.first))
        piece = text + np.cumsum(_BREAKS[data])[words.starts] if len(data) else text
        return cls(words, words.hashes(), text, piece[1:] == piece[:-1], language.view(np.uint64))

    def fingerprints(self, n: int, at: np.ndarray, hashes: np.ndarray | None = None) -> np.ndarray:
        """Of the ``n`` words from each place on; a phrase has others in every language."""
        grams = windows(self.hashes if hashes is None else hashes, n)[at] if n else np.uint64(0)
        return mix(grams ^ self.language[self.text[at]])

    def checks(self, n: int, at: np.ndarray) -> np.ndarray:
        """A second hash of the same phrases, from other codes for their bytes."""
        w = self.words
        other = Words(255 - w.data, w.bounds, w.starts, w.ends, w.first)
        return self.fingerprints(n, at, other.hashes() if n else None)

    def starts(self, sizes: Sequence[int], follows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each size and where its phrases start; all their words but the last must be in ``follows``.

        The phrase of no words is found at every word: its count is that of all words.
        """
        whole = np.ones(len(self.hashes), bool)
        for n in range(max(sizes) + 1):
            if n > 1:
                whole = whole[:-1] & follows[n - 2 :]
            if n in sizes:
                yield n, np.flatnonzero(whole)

    def write(self, at: int, n: int) -> str:
        w = self.words
        return b" ".join(w.data[a:b].tobytes() for a, b in zip(w.starts[at : at + n], w.ends[at : at + n], strict=True)).decode()


def _holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key's hash range is set."""
    places = (mix(keys) >> np.uint64(64 - int(len(bits) * 8 - 1).bit_length())).astype(np.int64)
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def _add_counts(total: np.ndarray, more: np.ndarray) -> None:
    total += np.minimum(more, MOST - total)


def _add_bits(total: np.ndarray, more: np.ndarray) -> None:
    total |= more


def key_bits(keys: DataFrame) -> np.ndarray:
    """A bit for the hash range of each number in the one column of ``keys``."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << TABLE_BITS >> 3, np.uint8)
        for batch in batches:
            places = (mix(batch.column(0).to_numpy().view(np.uint64)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            np.bitwise_or.at(bits, places >> 3, np.uint8(1) << (places & 7).astype(np.uint8))
        yield from sketches.blocks(bits.reshape(-1, BLOCK))

    return sketches.merged(keys.mapInArrow(fill, sketches.SCHEMA), (1 << TABLE_BITS >> 3) // BLOCK, "uint8", _add_bits)


def _added(columns: list[np.ndarray]) -> list[np.ndarray]:
    """One row for each key and check, with the sum of the counts and one of the pointers."""
    keys, checks, *_ = columns
    order = np.lexsort((checks, keys))
    keys, checks = keys[order], checks[order]
    new = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1]))[: len(keys)])
    counts = np.add.reduceat(columns[2][order], new) if len(new) else columns[2]
    return [keys[new], checks[new], counts, *(c[order][new] for c in columns[3:])]


def _batch(columns: list[np.ndarray]) -> pa.RecordBatch:
    signed = [c.view(np.int64) if c.dtype == np.uint64 else c for c in columns]
    return pa.RecordBatch.from_arrays(list(map(pa.array, signed)), names=["key", "check", "count", "row_key", "at", "n"])


class _Counter:
    """Counts the phrases of some sizes in two passes over the texts."""

    def __init__(self, docs: DataFrame, min_count: int, fingerprint_bits: int) -> None:
        self.docs, self.min_count = docs, min_count
        self.shift = np.uint64(64 - fingerprint_bits)

    def _phrases(self, sizes: Sequence[int], pairs):
        """A function from a batch to its phrases and, for each size, their starts and fingerprints."""
        shift = self.shift

        def find(batch: pa.RecordBatch) -> tuple[Phrases, Iterator[tuple[int, np.ndarray, np.ndarray]]]:
            found = Phrases.of(batch.column("text"), batch.column("language").to_numpy())
            follows = found.follows.copy()
            if pairs is not None:
                at = np.flatnonzero(follows)
                follows[at] = _holds(pairs.value, found.fingerprints(2, at) >> shift)
            return found, ((n, at, found.fingerprints(n, at) >> shift) for n, at in found.starts(sizes, follows))

        return find

    def sieve(self, sizes: Sequence[int], pairs=None) -> np.ndarray:
        """A bit for each hash range in which the phrases of these sizes are frequent, taken together."""
        phrases, least = self._phrases(sizes, pairs), min(self.min_count, MOST)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = np.zeros(1 << SIEVE_BITS, np.uint32)
            for batch in small_batches(batches):
                for _, _, keys in phrases(batch)[1]:
                    np.add.at(table, (mix(keys) >> np.uint64(64 - SIEVE_BITS)).astype(np.int64), np.uint32(1))
            yield from sketches.blocks(np.minimum(table, MOST).astype(np.uint16).reshape(-1, BLOCK))

        tables = self.docs.select("text", "language").mapInArrow(count, sketches.SCHEMA)
        finish = lambda block: np.packbits(block >= least, bitorder="little")
        return sketches.merged(tables, (1 << SIEVE_BITS) // BLOCK, "uint16", _add_counts, finish)

    def count(self, sizes: Sequence[int], pairs=None) -> DataFrame:
        """``key``, ``n``, ``count``, a pointer (``row_key``, ``at``) and whether phrases collide, for frequent keys."""
        phrases = self._phrases(sizes, pairs)
        frequent = self.docs.sparkSession.sparkContext.broadcast(self.sieve([n for n in sizes if n > 1], pairs))

        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[list[np.ndarray]] = []
            for batch in small_batches(batches):
                found, grams = phrases(batch)
                rows = batch.column("row_key").to_numpy()
                for n, at, keys in grams:
                    if n > 1:
                        some = _holds(frequent.value, keys) if len(frequent.value) else np.zeros(len(keys), bool)
                        at, keys = at[some], keys[some]
                    text = found.text[at]
                    place = (at - found.words.first[text]).astype(np.int32)
                    held.append(_added([keys, found.checks(n, at), np.ones(len(at), np.int64), rows[text], place, np.full(len(at), n, np.int32)]))
                if sum(len(columns[0]) for columns in held) > HELD_ROWS:
                    held = [_added([np.concatenate(c) for c in zip(*held, strict=True)])]
                    if len(held[0][0]) > HELD_ROWS // 2:
                        yield _batch(held.pop())
            if held:
                yield _batch(_added([np.concatenate(c) for c in zip(*held, strict=True)]))

        found = self.docs.mapInArrow(emit, "key long, check long, count long, row_key long, at int, n int")
        totals = found.groupBy("key").agg(
            F.sum("count").alias("count"),
            F.min(F.struct("row_key", "at", "n")).alias("pointer"),
            (F.min("check") != F.max("check")).alias("collides"),
        )
        return saved(totals.where(F.col("count") >= self.min_count).select("key", "count", "pointer.*", "collides"), "phrases")

    def texts(self, found: DataFrame) -> DataFrame:
        """``lang``, ``phrase``, ``n`` and ``count`` of the counted phrases that don't collide."""
        asked = found.where("NOT collides").groupBy("row_key").agg(F.collect_list(F.struct("at", "n", "count")).alias("asked"))
        # Pointers name the text with the smallest key, so few texts are named, and only those are shuffled.
        bits = self.docs.sparkSession.sparkContext.broadcast(key_bits(asked.select("row_key")))

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(bits.value):
                    yield batch.filter(pa.array(_holds(bits.value, batch.column("row_key").to_numpy().view(np.uint64))))

        # Copies of a text have the same key: one of them is enough.
        named = self.docs.mapInArrow(keep, self.docs.schema).dropDuplicates(["row_key"])

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                found = Phrases.of(batch.column("text"), batch.column("language").to_numpy())
                rows = [
                    (lang, found.write(int(first) + p["at"], p["n"]), p["n"], p["count"])
                    for lang, first, asked in zip(
                        batch.column("lang").to_pylist(), found.words.first, batch.column("asked").to_pylist(), strict=False
                    )
                    for p in asked
                ]
                columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.string(), pa.string(), pa.int32(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n", "count"])

        return named.join(asked, "row_key").mapInArrow(write, "lang string, phrase string, n int, count long")

    def recount(self, found: DataFrame, sizes: Sequence[int]) -> DataFrame:
        """The same for phrases with colliding fingerprints, counted by text.

        Of ``k`` different phrases, about ``k * k / 2**65`` pairs collide, so the list of
        these fingerprints stays short.
        """
        collided = np.sort(np.array([r.key for r in found.where("collides").select("key").collect()], np.int64).view(np.uint64))
        phrases = self._phrases(sizes, None)

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                found, grams = phrases(batch)
                lang = batch.column("lang").to_pylist()
                rows = [
                    (lang[found.text[i]], found.write(i, n), n) for n, at, keys in grams for i in at[np.isin(keys, collided)].tolist()
                ]
                if rows:
                    columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.string(), pa.string(), pa.int32()), strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])

        if not len(collided):
            return self.docs.sparkSession.createDataFrame([], "lang string, phrase string, n int, count long")
        counts = self.docs.mapInArrow(write, "lang string, phrase string, n int").groupBy("lang", "phrase", "n").count()
        return counts.where(F.col("count") >= self.min_count)


def frequent_phrases(
    docs: DataFrame, *, min_count: int = 100, max_words: int = 5, fingerprint_bits: int = 64
) -> DataFrame:
    """``lang``, ``phrase``, ``n`` (its words) and ``count`` for every frequent phrase of up to ``max_words`` words.

    The phrase of no words stands for all: its count is the number of words of the language.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    docs = docs.where("text IS NOT NULL").withColumn("language", F.xxhash64("lang")).withColumn("row_key", F.xxhash64("lang", "text"))
    counter = _Counter(docs, min_count, fingerprint_bits)
    short = counter.count(range(3))
    out = counter.texts(short).union(counter.recount(short, range(3)))
    if max_words > 2:
        # Colliding fingerprints may stand for pairs, whatever size their pointer has.
        pairs = key_bits(short.where("n = 2 OR collides").select("key"))
        if len(pairs):
            sizes = range(3, max_words + 1)
            long = counter.count(sizes, docs.sparkSession.sparkContext.broadcast(pairs))
            out = out.union(counter.texts(long)).union(counter.recount(long, sizes))
    return saved(out, "phrases")


def _part(first: Column | int, n: Column | int) -> Column:
    return F.array_join(F.slice("words", first, n), " ")


def collocations(
    docs: DataFrame, *, min_count: int = 100, max_words: int = 5, top: int = 2000, fingerprint_bits: int = 64
) -> DataFrame:
    """The ``top`` collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are cut at ``. , ; : ! ?`` and line ends, and those pieces at spaces and tabs into
    words, with A-Z as a-z. A phrase of 2 to ``max_words`` words that occurs ``a`` times,
    ``min_count`` or more, is cut in two parts that occur ``l`` and ``r`` times; with ``n``
    words in the language, ``score`` is 1000 a n / (l r), rounded down. Of all cuts, the one
    with the lowest score counts, and the earliest of several. A phrase inside a longer one
    that occurs as often is left out. Higher scores come first, then higher counts, then the
    phrase's bytes.

    A null ``lang`` counts as ``und``, a null text has no words, and every row counts,
    repeated or not. Other columns are not used.
    """
    found = frequent_phrases(docs, min_count=min_count, max_words=max_words, fingerprint_bits=fingerprint_bits)
    candidates = found.where("n > 1").withColumn("words", F.split("phrase", " ", -1))
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("n") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.col("n") - size + 1), lambda first: _part(first, size)),
    ))
    longer = candidates.where("n > 2").select("lang", F.explode(inner).alias("phrase"), "count")
    longer = longer.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    whole = candidates.join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR longer < count")

    cuts = whole.select("lang", "phrase", F.col("count").alias("a"), "words", "n", F.explode(F.sequence(F.lit(1), F.col("n") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("n") - F.col("k")).alias("right"))
    counts = lambda side, name: found.where("n > 0").select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
    words = found.where("n = 0").select("lang", F.col("count").alias("n"))
    cuts = cuts.join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"]).join(words, "lang")
    # Decimals hold the products, which may pass 64 bits.
    score = F.expr("(1000BD * CAST(a AS DECIMAL(16, 0)) * CAST(n AS DECIMAL(16, 0))) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
