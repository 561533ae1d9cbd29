"""Removal of lines that many documents repeat, such as licence notes and menus.

Most lines occur once, and nothing but their hashes is ever looked at. Two Bloom filters of
a fixed size find them: the first holds the hashes seen so far, the second those seen again.
Every task fills its own pair, and merging two pairs puts into the second filter what both
first ones hold. A line that the merged second filter doesn't know is certainly unique. Only
the other lines, repeated ones and a few false alarms, are shuffled, by digest, to count
their documents exactly and to choose the one that keeps them.

With more lines than the filters are made for, more unique lines are shuffled too; the
result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchweave.llm import sketches
from pitchweave.llm.store import saved
from pitchweave.llm.text import Words, mix, small_batches, utf8

# Bits of each filter (16 MB), bits that a hash sets, and bytes of one filter in a block.
FILTER_BITS = 27
PROBES = 2
BLOCK = 1 << 15
# A key that more than one in this many suspected lines has is hot: there are fewer hot keys than this.
HOT_SHARE = 10_000

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def line_keys(texts: pa.Array, least: int) -> tuple[np.ndarray, Words]:
    """The lines whose key has ``least`` characters or more: their numbers in their texts, and their keys.

    A key is a line without white space at both ends. The keys come as words, so those of
    one text are next to each other.
    """
    data, bounds = utf8(texts)
    feeds = np.flatnonzero(data == 10)
    # A line starts with each text and after each line feed; an empty text has one line too.
    starts = np.sort(np.concatenate([bounds[:-1], feeds + 1]), kind="stable")
    first = np.arange(len(bounds)) + np.searchsorted(feeds, bounds)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    ends = np.append(starts[1:], len(data))
    solid = np.flatnonzero(~_SPACE[data])
    a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    some = np.flatnonzero(b - a > 0)
    starts, ends = solid[a[some]], solid[b[some] - 1] + 1
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = characters[ends] - characters[starts] >= least
    some = some[long]
    number = some - first[text[some]]
    return number, Words(data, bounds, starts[long], ends[long], np.searchsorted(text[some], np.arange(len(bounds))))


def _bits(hashes: np.ndarray, filter_bits: int) -> np.ndarray:
    """The filter bits of each hash, one row for each probe."""
    shift = np.uint64(64 - filter_bits)
    return np.array([(mix(hashes + np.uint64(k)) >> shift).astype(np.int64) for k in range(PROBES)])


def _holds(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).all(axis=0)


def _put(bits: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bits, places.ravel() >> 3, np.uint8(1) << (places.ravel() & 7).astype(np.uint8))


def merge_filters(total: np.ndarray, more: np.ndarray) -> None:
    """Add to a block of both filters, first and second, that of other rows."""
    half = len(total) // 2
    total[half:] |= more[half:] | (total[:half] & more[:half])
    total[:half] |= more[:half]


def repeated_filter(docs: DataFrame, least: int, filter_bits: int) -> np.ndarray:
    """The bits of a filter that knows every key on two lines or more."""
    rows = max(1, (1 << filter_bits >> 3) // BLOCK)
    width = (1 << filter_bits >> 3) // rows

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(rows * width, np.uint8), np.zeros(rows * width, np.uint8)
        for batch in small_batches(batches):
            _, keys = line_keys(batch.column("text"), least)
            hashes, times = np.unique(keys.hashes(lower=True), return_counts=True)
            places = _bits(hashes, filter_bits)
            _put(twice, places[:, (times > 1) | _holds(once, places)])
            _put(once, places)
        yield from sketches.blocks(np.hstack([once.reshape(rows, width), twice.reshape(rows, width)]))

    tables = docs.select("text").mapInArrow(fill, sketches.SCHEMA)
    bits = sketches.merged(tables, rows, "uint8", merge_filters, lambda block: block[width:])
    return bits if len(bits) else np.zeros(rows * width, np.uint8)


def _suspects(docs: DataFrame, least: int, filter_bits: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``key`` (a digest) and ``lines`` for every key of a document that may be repeated."""
    known = docs.sparkSession.sparkContext.broadcast(repeated_filter(docs, least, filter_bits))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            number, keys = line_keys(batch.column("text"), least)
            some = np.flatnonzero(_holds(known.value, _bits(keys.hashes(lower=True), filter_bits)))
            text = np.searchsorted(keys.first, some, "right") - 1
            data = keys.data.tobytes()
            found: dict[tuple[int, bytes], list[int]] = {}
            spans = zip(text.tolist(), keys.starts[some].tolist(), keys.ends[some].tolist(), number[some].tolist(), strict=True)
            for t, a, b, line in spans:
                found.setdefault((t, hashlib.blake2b(data[a:b].lower(), digest_size=16).digest()), []).append(line)
            own = batch.select(["doc_id", "text_key"]).take(pa.array([t for t, _ in found], pa.int64()))
            new = [pa.array([key for _, key in found], pa.binary()), pa.array(found.values(), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*own.columns, *new], names=["doc_id", "text_key", "key", "lines"])

    return saved(docs.mapInArrow(find, "doc_id long, text_key long, key binary, lines array<int>"), "lines")


def repeated_lines(docs: DataFrame, *, least: int, documents: int, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``doc_id``, ``text_key`` and ``dropped``: the numbers of the lines that another document keeps.

    ``docs`` has ``doc_id``, ``text`` and ``text_key``, a hash of the text.
    """
    suspects = _suspects(docs.where("doc_id IS NOT NULL"), least, filter_bits)
    # A key's rows are added up before they are shuffled, so a very common line is no burden.
    holders = suspects.groupBy("key").agg(F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("keeper"))
    repeated = saved(holders.where(F.col("holders") >= documents), "lines")
    hot = F.col("holders") > F.lit(suspects.count() // HOT_SHARE)
    # Hot keys are few by definition and go to all tasks; every other key has few rows.
    common = suspects.join(F.broadcast(repeated.where(hot).select("key", "keeper")), "key", "left")
    rest = common.where("keeper IS NULL").drop("keeper").join(repeated.where(~hot).select("key", "keeper"), "key")
    gone = common.where("keeper IS NOT NULL").select(*rest.columns).union(rest).where("doc_id < keeper")
    return gone.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_set("lines")).alias("dropped"))


def remove_repeated_lines(
    docs: DataFrame, *, least: int = 40, documents: int = 5, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text`` for every row of ``docs``.

    Lines end at line feeds. Two lines are equal if they are so without white space at both
    ends and with A-Z as a-z. A line of ``least`` characters or more that ``documents``
    documents or more hold stays only in the one with the largest ``doc_id``, there as often
    as it occurs. ``kept_text`` has the lines that stay, unchanged.

    A null or empty text is one empty line. Rows with the same ``doc_id`` count as one
    document; rows without one count for nothing and stay whole. Other columns are not used.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    dropped = saved(repeated_lines(docs, least=least, documents=documents, filter_bits=filter_bits), "lines")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, gone, kept = [], [], []
            for text, lines in zip(batch.column("text").to_pylist(), batch.column("dropped").to_pylist(), strict=True):
                text = text or ""
                counts.append(text.count("\n") + 1)
                gone.append(len(lines or ()))
                if lines:
                    lines = set(lines)
                    text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in lines)
                kept.append(text)
            new = [pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *new], names=["doc_id", "n_lines", "n_dropped", "kept_text"])

    schema = "doc_id long, n_lines long, n_dropped long, kept_text string"
    return docs.join(dropped, ["doc_id", "text_key"], "left").mapInArrow(cut, schema)
