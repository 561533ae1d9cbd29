"""Removal of passages that an earlier document already holds, by seed and extend.

Seeds are winnowed anchors: of the short word sequences in every window of ``length``
words, the one with the smallest hash. Equal windows choose equal anchors, so documents
that share a window meet when they are joined on anchors, and most anchors occur once and
drop out there. From a seed, the match is extended both ways as far as windows with that
anchor reach. Occurrences whose whole extension is equal are settled by one comparison;
only where extensions differ, at the edge of a repeat, are their windows compared one by
one. Overlapping matches add up to the maximal repeats of at least ``length`` words.

The first document that holds a passage is found by an aggregate, never by pairing all
holders, so a passage shared by a third of all documents costs one row for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchweave.llm.store import saved
from pitchweave.llm.text import batch_words, small_batches, span_hashes, windows

DOC = ["doc_id", "text_key"]


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of the ``n`` values from each place on, by doubling."""
    reach = 1
    while 2 * reach <= n:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[: len(values) - (n - reach)], values[n - reach :])


def anchor_runs(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, anchor and content hash of each run of windows with one anchor."""
    seed = length // 3
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if len(words) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    anchors = _least(windows(words, seed), length - seed + 1)
    inside = text[: len(anchors)] == text[length - 1 :]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (anchors[1:] != anchors[:-1]) | (text[1 : len(anchors)] != text[: len(anchors) - 1])
    last = inside.copy()
    last[:-1] &= ~inside[1:] | new[1:]
    starts, ends = np.flatnonzero(new), np.flatnonzero(last)
    content = np.zeros(len(starts), np.uint64)
    step = 4096
    for i in range(0, len(starts), step):
        a, b = starts[i : i + step], ends[i : i + step] + length
        content[i : i + step] = span_hashes(words[a[0] : b[-1]], a - a[0], b - a[0])
    return text[starts], starts - first[text[starts]], ends - starts + 1, anchors[starts], content


def _occurrences(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = batch_words(batch.column("text"))
            text, start, n, anchor, content = anchor_runs(words.hashes(), words.first, length)
            own = batch.select(DOC).take(pa.array(text))
            new = [pa.array(start, pa.int32()), pa.array(n, pa.int32()), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))]
            yield pa.RecordBatch.from_arrays([*own.columns, *new], names=[*DOC, "start", "n", "anchor", "content"])

    schema = "doc_id long, text_key long, start int, n int, anchor long, content long"
    return saved(docs.mapInArrow(find, schema), "repeats")


def _edges(differing: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``content`` and ``at`` for the windows that a smaller document holds in another surrounding."""
    asked = differing.groupBy(*DOC).agg(F.collect_list(F.struct("anchor", "content", "start", "n")).alias("runs"))
    asked = saved(asked, "repeats")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = batch_words(batch.column("text"))
            hashes = windows(words.hashes(), length)
            runs = batch.column("runs")
            text = np.repeat(np.arange(batch.num_rows), np.diff(runs.offsets.to_numpy()))
            runs = runs.flatten()
            anchor, content, start, n = (runs.field(k).to_numpy() for k in range(4))
            run = np.repeat(np.arange(len(n)), n)
            at = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
            window = hashes[words.first[text[run]] + start[run] + at]
            # A text that repeats itself has the same window at many places: they share a row.
            order = np.lexsort((at, window, run))
            run, window, at = run[order], window[order], at[order]
            new = np.flatnonzero(np.append(True, (run[1:] != run[:-1]) | (window[1:] != window[:-1]))[: len(run)])
            places = pa.ListArray.from_arrays(pa.array([*new, len(at)], pa.int32()), pa.array(at, pa.int32()))
            run, window = run[new], window[new]
            ids = batch.column("doc_id").take(pa.array(text[run]))
            new = [pa.array(anchor[run]), pa.array(content[run]), places, pa.array(window.view(np.int64))]
            yield pa.RecordBatch.from_arrays([ids, *new], names=["doc_id", "anchor", "content", "at", "window"])

    parts = saved(docs.join(asked, DOC).mapInArrow(extend, "doc_id long, anchor long, content long, at array<int>, window long"), "repeats")
    earliest = parts.groupBy("anchor", "window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    held = parts.join(earliest.where("earliest < latest").drop("latest"), ["anchor", "window"]).where("doc_id > earliest")
    return held.select("anchor", "content", F.explode("at").alias("at"))


def repeated_passages(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``text_key`` and ``passages``: word ranges that a document with a smaller ``doc_id`` holds too.

    ``docs`` has ``doc_id``, ``text`` and ``text_key``, a hash of the text.
    """
    found = _occurrences(docs.where("doc_id IS NOT NULL"), length)
    shared = found.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    seeds = saved(found.join(shared.select("anchor"), "anchor"), "repeats")
    same = ["anchor", "content"]
    first = saved(seeds.groupBy(*same).agg(F.min(F.struct(*DOC, "start", "n")).alias("first")), "repeats")
    seeds = seeds.join(first.select(*same, F.col("first.doc_id").alias("earliest")), same)
    whole = seeds.where("doc_id > earliest").select(*DOC, "start", (F.col("start") + F.col("n") + length - 1).alias("end"))

    several = first.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1")
    differing = first.join(several, "anchor", "left_semi").select(*same, "first.*")
    begins = F.col("start") + F.col("at")
    edges = seeds.where("doc_id = earliest").join(_edges(differing, docs, length), same)
    edges = edges.select(*DOC, begins.alias("start"), (begins + length).alias("end"))
    return whole.union(edges).groupBy(*DOC).agg(F.collect_set(F.struct("start", "end")).alias("passages"))


def remove_repeats(docs: DataFrame, *, length: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` for every row of ``docs``.

    Each word goes that lies in a window of ``length`` words which a document with a
    smaller ``doc_id`` also holds; passages are judged on the input, not on what is left.
    ``kept_text`` has the other words, joined by single spaces. A null text has no words.
    Rows with the same ``doc_id`` don't count against each other, and rows without one
    stay whole. Other columns are not used.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    passages = saved(repeated_passages(docs, length), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, removed, kept = [], [], []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("passages").to_pylist(), strict=True):
                words = (text or "").encode().split()
                counts.append(len(words))
                if ranges:
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, [r["start"] for r in ranges], 1)
                    np.add.at(depth, [r["end"] for r in ranges], -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            new = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *new], names=["doc_id", "n_words", "n_removed", "kept_text"])

    return docs.join(passages, DOC, "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")
