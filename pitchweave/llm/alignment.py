"""Alignment of two tokenizers: which of their tokens cover the same bytes, and how usual each pair is.

Both tokenizers cut a text into tokens. Where both cut, a group ends; tokens of the two
that overlap are linked. A link is as usual as the number of documents that have the same
pair of tokens linked, which takes a count over the whole corpus:

1. Every task turns its documents into records of pair and document, and writes them in
   sorted, compressed runs. A run's pairs are also listed apart with their numbers of
   documents, in one list for each part of the first tokenizer's ids.
2. A k-way heap merge adds up the lists of a part. It yields pairs ordered by their first
   token, so each token's highest count is known as soon as its pairs have passed.
3. The counts go back to the runs that asked, which add them up by document.

Only lists of distinct pairs meet in one task, never the documents that hold them: a pair
found in every document costs one entry a run. With many runs, the merge takes several steps.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pitchweave.llm.store import saved
from pitchweave.llm.text import Words, small_batches, utf8

# Records and documents of one run, parts of the first tokenizer's ids (by its low six bits), and runs merged in one step.
RUN_RECORDS = 1 << 21
RUN_DOCUMENTS = 1 << 16
PARTS = 64
FAN_IN = 512
# Stretches of text whose tokens a task remembers.
REMEMBERED = 300_000

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ROW = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RUN = f"run long, part int, data binary, rows array<struct<{ROW.replace(' ', ':').replace(',:', ',')}>>"


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b != 173]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Aligner:
    """Tokens, groups and links of whole batches by two tokenizers.

    No token of either reaches from one word into the space before the next. So a text can
    be cut there, and each distinct stretch between two cuts is aligned only once.
    """

    def __init__(self, first: str, second: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self.a = Tokenizer.from_str(first)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=second)
        byte = byte_level_alphabet()
        vocabulary = self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            self.a_bytes[k] = bytes(byte[c] for c in token)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)
        ]
        self.cuts = not any("▁" in p.lstrip("▁") for p in pieces)
        self._forget()

    def _forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.fine = np.zeros(0, bool)
        self.counts = np.zeros((0, 4), np.int64)
        self.begins, self.links = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        self.groups: list[str] = []

    def _stretches(self, texts: pa.Array) -> Words:
        """Each text with a space before it, cut before every space that follows an end of a word."""
        data, bounds = utf8(texts)
        data = np.insert(data, bounds[:-1], 32)
        bounds = bounds + np.arange(len(bounds))
        cut = np.zeros(len(data), bool)
        if self.cuts:
            # A character of two bytes is no white space unless it begins with 0xC2; longer ones are not looked at.
            cut[1:] = (data[:-1] > 32) & (data[:-1] < 127)
            cut[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
            cut &= data == 32
            cut[bounds[1:] - 1] = False  # the second tokenizer makes nothing of a single space
        cut[bounds[:-1]] = True
        starts = np.flatnonzero(cut)
        return Words(data, bounds, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, bounds))

    def _learn(self, hashes: np.ndarray, stretches: list[bytes]) -> None:
        texts = [s.decode() for s in stretches]
        a = [found.ids for found in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        b = self.b.encode([t[1:] for t in texts], num_threads=1)
        spell = lambda ids, table: b"".join([table[k] for k in ids])
        fine = np.array([spell(x, self.a_bytes) == s == spell(y, self.b_bytes) for x, y, s in zip(a, b, stretches, strict=True)], bool)
        a, b = ([ids if ok else [] for ids, ok in zip(side, fine, strict=True)] for side in (a, b))
        ends = np.cumsum([len(s) if ok else 0 for s, ok in zip(stretches, fine, strict=True)])
        a_ids, b_ids = (np.array([k for ids in side for k in ids], np.int64) for side in (a, b))
        a_ends = np.cumsum([len(self.a_bytes[k]) for k in a_ids.tolist()]).astype(np.int64)
        b_ends = np.cumsum([len(self.b_bytes[k]) for k in b_ids.tolist()]).astype(np.int64)
        # Between two neighbouring cuts of either side lie one token of each: a link.
        any_cut, both_cut = np.union1d(a_ends, b_ends), np.intersect1d(a_ends, b_ends)
        links = a_ids[np.searchsorted(a_ends, any_cut)] << 24 | b_ids[np.searchsorted(b_ends, any_cut)] if len(any_cut) else any_cut
        within = lambda cuts: np.diff(np.searchsorted(cuts, ends, "right"), prepend=0)
        counts = np.stack([within(c) for c in (a_ends, b_ends, both_cut, any_cut)], axis=1)

        names = [list(map(str, ids.tolist())) for ids in (a_ids, b_ids)]
        stops = [[0, *np.searchsorted(e, both_cut, "right").tolist()] for e in (a_ends, b_ends)]
        groups = [
            ",".join(names[0][i:j]) + "|" + ",".join(names[1][k:n])
            for (i, j), (k, n) in zip(pairwise(stops[0]), pairwise(stops[1]), strict=True)
        ]
        last = np.cumsum(counts[:, 2]).tolist()
        self.groups += [";".join(groups[i:j]) for i, j in pairwise([0, *last])]
        self.begins = np.append(self.begins, len(self.links) + np.cumsum(counts[:, 3]) - counts[:, 3])
        self.links = np.append(self.links, links.astype(np.uint64))
        self.counts, self.fine = np.concatenate([self.counts, counts]), np.append(self.fine, fine)
        known = np.append(self.known, hashes)
        place = np.append(self.place, np.arange(len(self.place), len(known)))
        order = np.argsort(known)
        self.known, self.place = known[order], place[order]

    def align(self, texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Four counts for each text, the digest of its groups, and all linked pairs with the text of each."""
        found = self._stretches(texts)
        distinct, sample, of = np.unique(found.hashes(), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        data = found.data.tobytes()
        spans = zip(found.starts[sample[new]].tolist(), found.ends[sample[new]].tolist(), strict=True)
        if len(new):
            self._learn(distinct[new], [data[i:j] for i, j in spans])
        at = self.place[np.searchsorted(self.known, distinct)][of]
        first = found.first
        # A text without tokens has only the space put before it, or a stretch that a tokenizer doesn't spell.
        fine = np.logical_and.reduceat(self.fine[at], first[:-1]) & (np.diff(found.bounds) > 1)
        counts = np.add.reduceat(self.counts[at], first[:-1]) * fine[:, None]
        places = at.tolist()
        digests = [
            hashlib.sha256(";".join([self.groups[k] for k in places[i:j]]).encode()).hexdigest() if ok else ""
            for ok, i, j in zip(fine.tolist(), first[:-1].tolist(), first[1:].tolist(), strict=True)
        ]
        text = np.repeat(np.arange(len(fine)), np.diff(first))
        at, text = at[fine[text]], text[fine[text]]
        sizes = self.counts[at, 3]
        before = np.cumsum(sizes) - sizes
        links = self.links[np.repeat(self.begins[at] - before, sizes) + np.arange(sizes.sum())]
        return counts, digests, links, np.repeat(text, sizes)


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of one length, in compressed form."""
    return zstandard.ZstdCompressor(level=3).compress(b"".join(c.tobytes() for c in columns))


def _unpack(data: bytes, *types: str) -> list[np.ndarray]:
    data = zstandard.ZstdDecompressor().decompress(data)
    rows = len(data) // sum(np.dtype(t).itemsize for t in types)
    out, at = [], 0
    for t in types:
        out.append(np.frombuffer(data, t, rows, at))
        at += out[-1].nbytes
    return out


def _pack_pairs(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    """Rising pairs as differences, which compress well."""
    return _pack(np.diff(pairs, prepend=np.uint64(0)), counts.astype(np.uint64))


def _unpack_pairs(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = _unpack(data, "u8", "u8")
    return np.cumsum(steps, dtype=np.uint64), counts


def _run(number: int, links: list[np.ndarray], rows: list[dict]) -> Iterator[dict]:
    """The rows of one run: its documents and their records, and a list of pairs for each part."""
    # Ordered by part, pair and document.
    keys = np.sort(np.concatenate(links))
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    times, keys = np.diff(np.append(new, len(keys))), keys[new]
    pairs = keys >> np.uint64(16)
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
    documents, pairs = np.diff(np.append(first, len(pairs))), pairs[first]
    records = _pack((keys & np.uint64(0xFFFF)).astype(np.uint16), times.astype(np.uint32), np.isin(np.arange(len(keys)), first))
    yield {"run": number, "part": -1, "data": records, "rows": rows}
    part = pairs >> np.uint64(42)
    for k in np.unique(part):
        i, j = np.searchsorted(part, [k, k + np.uint64(1)])
        yield {"run": number, "part": int(k), "data": _pack_pairs(pairs[i:j], documents[i:j]), "rows": None}


def _runs(docs: DataFrame, first: str, second: str) -> DataFrame:
    with open(first, encoding="utf-8") as f, open(second, "rb") as g:
        models = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    to_arrow = pa.schema([
        ("run", pa.int64()), ("part", pa.int32()), ("data", pa.binary()),
        ("rows", pa.list_(pa.struct([("doc_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("groups_sha256", pa.string())]))),
    ])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = None, None
        links, rows, size = [], [], 0
        for batch in small_batches(batches):
            aligner = aligner or Aligner(*models.value)
            if number is None:
                number = batch.column("task")[0].as_py() << 32
            for start in range(0, batch.num_rows, RUN_DOCUMENTS):
                some = batch.slice(start, RUN_DOCUMENTS)
                if rows and (size > RUN_RECORDS or len(rows) + some.num_rows > RUN_DOCUMENTS):
                    yield pa.RecordBatch.from_pylist(list(_run(number, links, rows)), to_arrow)
                    number, links, rows, size = number + 1, [], [], 0
                counts, digests, pairs, text = aligner.align(some.column("text"))
                # Part (the low bits of the first id), first id and second id of a pair, then its document.
                part = pairs >> np.uint64(24) & np.uint64(PARTS - 1)
                rest = (pairs >> np.uint64(24 + 6)) << np.uint64(40) | (pairs & np.uint64(0xFFFFFF)) << np.uint64(16)
                links.append(part << np.uint64(58) | rest | (text + len(rows)).astype(np.uint64))
                size += len(pairs)
                columns = [some.column("doc_id").to_pylist(), *counts.T.tolist(), digests]
                rows += [dict(zip(("doc_id", *COUNTS, "groups_sha256"), r, strict=True)) for r in zip(*columns, strict=True)]
        if rows:
            yield pa.RecordBatch.from_pylist(list(_run(number, links, rows)), to_arrow)

    return saved(docs.select("doc_id", "text", F.spark_partition_id().alias("task")).mapInArrow(write, RUN), "alignment")


def _merge(lists: pa.Table) -> pa.Table:
    """One list of pairs from those of several runs, by a heap that always holds each one's next pair."""

    def entries(data: bytes) -> Iterator[int]:
        pairs, counts = _unpack_pairs(data)
        for i in range(0, len(pairs), 4096):
            yield from [p << 64 | c for p, c in zip(pairs[i : i + 4096].tolist(), counts[i : i + 4096].tolist(), strict=True)]

    pairs, counts, last = [], [], -1
    for entry in heapq.merge(*map(entries, lists.column("data").to_pylist())):
        pair = entry >> 64
        if pair == last:
            counts[-1] += entry & 0xFFFFFFFFFFFFFFFF
        else:
            pairs.append(pair)
            counts.append(entry & 0xFFFFFFFFFFFFFFFF)
            last = pair
    data = _pack_pairs(np.array(pairs, np.uint64), np.array(counts, np.uint64))
    return pa.table({"lot": lists.column("lot")[:1], "part": lists.column("part")[:1], "data": pa.array([data], pa.binary())})


def _answer(lists: pa.Table, totals: pa.Table) -> pa.Table:
    """For each run's list of a part: the corpus-wide count of its pairs, and whether it is their first id's highest."""
    answers = []
    if lists.num_rows:
        pairs, counts = _unpack_pairs(totals.column("data")[0].as_py())
        side = pairs >> np.uint64(24)
        new = np.flatnonzero(np.append(True, side[1:] != side[:-1]))
        best = counts == np.repeat(np.maximum.reduceat(counts, new), np.diff(np.append(new, len(side))))
        for data in lists.column("data").to_pylist():
            at = np.searchsorted(pairs, _unpack_pairs(data)[0])
            answers.append(_pack(counts[at], best[at]))
    return pa.table({"run": lists.column("run"), "part": lists.column("part"), "data": pa.array(answers, pa.binary())})


def _finish(run: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of one run with their sums over all links."""
    rows = run.column("rows").combine_chunks().flatten()
    best, total = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    if answers.num_rows:
        found = [_unpack(a["data"], "u8", "?") for a in sorted(answers.select(["part", "data"]).to_pylist(), key=lambda a: a["part"])]
        count, highest = (np.concatenate(c) for c in zip(*found, strict=True))
        document, times, new = _unpack(run.column("data")[0].as_py(), "u2", "u4", "?")
        pair = np.cumsum(new) - 1
        np.add.at(best, document, times * highest[pair])
        np.add.at(total, document, times * count[pair].astype(np.int64))
    names = ["doc_id", *COUNTS, "groups_sha256"]
    return pa.table([*(rows.field(c) for c in names), pa.array(best), pa.array(total)], names=[*names, "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, *, first: str | None = None, second: str | None = None, fan_in: int = FAN_IN) -> DataFrame:
    """How two tokenizers' tokens of each document match: one row for every row of ``docs``.

    ``first`` is the file of a byte-level tokenizer, ``second`` that of a piece model that
    puts a space before a text, as is done here for the first one; by default they are
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.

    Returns ``doc_id``; the numbers of tokens ``n_a`` and ``n_b``, of groups and of links;
    ``groups_sha256``, the digest of all groups' ids (``1,2|7;3|8,9``); ``n_best``, the links
    whose pair is found in more documents than any other pair of its first token, or in as
    many; and ``count_sum``, the sum of these numbers of documents over all links.

    A text that is null or empty, or that a tokenizer doesn't spell byte for byte, has no
    tokens: its numbers are 0 and its digest is empty. Each row counts as a document, also
    one without an id or a repeated one. Other columns are not used.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    runs = _runs(docs, first or os.path.join(folder, "byte_bpe_50k.json"), second or os.path.join(folder, "piece_bpe_32k.model"))
    lists = runs.where("part >= 0").select("run", "part", "data")
    lot = lambda column, lots: F.pmod(F.xxhash64(column), F.lit(lots)).cast("int").alias("lot")
    several = lots = max(1, -(-runs.where("part = -1").count() // fan_in))
    totals = lists.select(lot("run", lots), "part", "data")
    while True:
        totals = saved(totals.groupBy("lot", "part").applyInArrow(_merge, "lot int, part int, data binary"), "alignment")
        if several == 1:
            break
        several = -(-several // fan_in)
        totals = totals.select(lot("lot", several), "part", "data")
    totals = totals.select(F.explode(F.sequence(F.lit(0), F.lit(lots - 1))).alias("lot"), "part", "data")
    asked = lists.select(lot("run", lots), "run", "part", "data").groupBy("lot", "part").cogroup(totals.groupBy("lot", "part"))
    answers = asked.applyInArrow(_answer, "run long, part int, data binary")
    whole = runs.where("part = -1").groupBy("run").cogroup(answers.groupBy("run"))
    return whole.applyInArrow(_finish, f"{ROW}, n_best long, count_sum long")
