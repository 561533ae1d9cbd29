"""Scoring texts with a trigram language model that Spark counts over the corpus.

Every word, pair and triple of the training texts takes part, however rare. The model is
never in one place: its tries grow in number with the corpus, and each holds the n-grams of
some contexts.

1. Every task writes its texts as runs: a list of distinct words and a number for each token.
2. Each run lists its n-grams once, sorted by context, and sends every trie its share.
3. A trie adds up the lists, and answers each run with quantised probabilities in the order
   of its list, those of n-grams that only held-out texts have included.
4. Each run puts the answers together to scores of its texts.

So a text's tokens are never shuffled as rows, and a common word costs one entry a run. An
n-gram's probability is mixed with that of the next shorter one, which counts as a fixed
number of further tokens of the context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchweave.llm.gram_trie import GramTrie, restored
from pitchweave.llm.packed import pack, unpack
from pitchweave.llm.store import saved
from pitchweave.llm.text import batch_words, mix, small_batches

# Tokens of one run and documents in it; tokens of the corpus for each trie.
RUN_TOKENS = 1 << 21
RUN_DOCUMENTS = 1 << 16
TRIE_TOKENS = 1 << 21
# Further tokens of a context that the next shorter n-gram's probability counts for: on
# held-out prose, larger weights for pairs and smaller ones for triples did best.
PAIR_WEIGHT = 2000.0
TRIPLE_WEIGHT = 6.0
END, BEGIN, AFTER = mix(np.array([0x454E44, 0x424547, 0x414654], np.uint64))
CONTEXT_BITS = 48

ROWS = "array<struct<doc_id:long,held_out:boolean,n_tokens:long>>"
ANSWER = "run long, part int, kind string, data binary, n long, kinds long"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with A-Z lower-cased and ``END`` after each text, and where each text begins."""
    words = batch_words(texts)
    ends = words.first[1:]
    return np.insert(words.hashes(lower=True), ends, np.uint64(END)), np.append(0, ends + np.arange(1, len(ends) + 1))


def _run(number: int, found: list[np.ndarray], rows: list[dict]) -> dict:
    """One run: its words, most frequent first, how often training texts have them, and the tokens as places in that list."""
    words, place, seen = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    order = np.argsort(-seen, kind="stable")
    rank = np.empty(len(words), np.uint32)
    rank[order] = np.arange(len(words))
    place = rank[place]
    trained = np.repeat([not r["held_out"] for r in rows], [r["n_tokens"] for r in rows])
    n = np.bincount(place[trained], minlength=len(words)).astype(np.uint32)
    return {"run": number, "words": pack(words[order], n), "tokens": pack(place), "rows": rows, "n": len(place)}


def _runs(docs: DataFrame) -> DataFrame:
    row = pa.struct([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64())])
    to_arrow = pa.schema([("run", pa.int64()), ("words", pa.binary()), ("tokens", pa.binary()), ("rows", pa.list_(row)), ("n", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, found, rows, size = None, [], [], 0
        for batch in small_batches(batches):
            number = batch.column("task")[0].as_py() << 32 if number is None else number
            for start in range(0, batch.num_rows, RUN_DOCUMENTS):
                some = batch.slice(start, RUN_DOCUMENTS)
                if rows and (size > RUN_TOKENS or len(rows) + some.num_rows > RUN_DOCUMENTS):
                    yield pa.RecordBatch.from_pylist([_run(number, found, rows)], to_arrow)
                    number, found, rows, size = number + 1, [], [], 0
                hashes, begins = tokens(some.column("text"))
                found.append(hashes)
                size += len(hashes)
                columns = some.column("doc_id").to_pylist(), some.column("held_out").to_pylist(), np.diff(begins).tolist()
                rows += [{"doc_id": d, "held_out": h, "n_tokens": n} for d, h, n in zip(*columns, strict=True)]
        if rows:
            yield pa.RecordBatch.from_pylist([_run(number, found, rows)], to_arrow)

    chosen = docs.select("doc_id", "text", "held_out", F.spark_partition_id().alias("task"))
    return saved(chosen.mapInArrow(write, f"run long, words binary, tokens binary, rows {ROWS}, n long"), "model")


class _Grams:
    """The n-grams of a run: each token after the two before it, and one mark after each text's end.

    The mark makes every pair the context of something, so a pair's count is its context's.
    """

    def __init__(self, words: np.ndarray, place: np.ndarray, sizes: np.ndarray) -> None:
        # Two marks stand before each text and one after it.
        ends = np.cumsum(sizes)
        text = np.insert(words[place], np.repeat(np.append(0, ends[:-1]), 2), BEGIN)
        text = np.insert(text, ends + 2 * np.arange(1, len(ends) + 1), AFTER)
        whole = np.ones(len(text), bool)  # where a gram starts: anywhere but at the last two tokens of a text
        last = np.cumsum(sizes + 3)
        whole[last - 1] = whole[last - 2] = False
        starts = np.flatnonzero(whole[:-2])
        second = text[starts + 1]
        context = mix(text[starts] ^ (second << np.uint64(5) | second >> np.uint64(59))) >> np.uint64(64 - CONTEXT_BITS)
        follower = (mix(text[starts + 2]) >> np.uint64(32)).astype(np.uint32)
        del text, second, starts, whole
        order = np.lexsort((follower, context))
        context, follower = context[order], follower[order]
        new_context = np.append(True, context[1:] != context[:-1])
        new = new_context | np.append(True, follower[1:] != follower[:-1])
        self.of = np.empty(len(order), np.int32)  # place of each gram in the list
        self.of[order] = np.cumsum(new, dtype=np.int32) - 1
        self.contexts, self.followers = context[new_context], follower[new]
        self.context_of = (np.cumsum(new_context, dtype=np.int32) - 1)[new]  # context of each entry


def _parts(keys: np.ndarray, width: int, bits: int) -> np.ndarray:
    """Where the sorted ``keys`` of ``width`` bits pass from one part to the next."""
    edges = np.arange(1 << bits, dtype=np.uint64) << np.uint64(width - bits)
    return np.append(np.searchsorted(keys, edges), len(keys))


def _lists(runs: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """Each run's words and n-grams with their training counts, one row for each part."""

    def rows(number: int, cuts: np.ndarray, cut) -> pa.RecordBatch:
        some = np.flatnonzero(np.diff(cuts))
        data = [cut(cuts[k], cuts[k + 1]) for k in some]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(some), number)), pa.array(some, pa.int32()), pa.array(data, pa.binary())], names=["run", "part", "data"]
        )

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, data in zip(batch.column("run").to_pylist(), batch.column("words").to_pylist(), strict=True):
                found, n = unpack(data, "u8", "u4")
                order = np.argsort(found)
                found, n = found[order], n[order]
                yield rows(run, _parts(found, 64, bits), lambda a, b, f=found, n=n: pack(np.diff(f[a:b], prepend=np.uint64(0)), n[a:b]))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                sizes, held = np.array(run["n_tokens"], np.int64), np.array(run["held_out"], bool)
                found = _Grams(unpack(run["words"], "u8", "u4")[0], unpack(run["tokens"], "u4")[0], sizes)
                n = np.bincount(found.of[np.repeat(~held, sizes + 1)], minlength=len(found.followers)).astype(np.uint32)
                first = np.searchsorted(found.context_of, np.arange(len(found.contexts) + 1))

                def cut(a: int, b: int, f: _Grams = found, n: np.ndarray = n, first: np.ndarray = first) -> bytes:
                    i, j = first[a], first[b]
                    return pack(np.diff(f.contexts[a:b], prepend=np.uint64(0)), np.diff(first[a : b + 1]).astype(np.uint32), f.followers[i:j], n[i:j])

                yield rows(run["run"], _parts(found.contexts, CONTEXT_BITS, bits), cut)

    schema = "run long, part int, data binary"
    asked = runs.select("run", "words", "tokens", F.col("rows.held_out"), F.col("rows.n_tokens"))
    return runs.select("run", "words").mapInArrow(words, schema), asked.mapInArrow(grams, schema)


def _answers(lists: pa.Table, kind: str, data: list[bytes], n: int = 0, kinds: int = 0) -> pa.Table:
    """One row for each run that asked; the first one also carries the part's totals."""
    first = np.arange(lists.num_rows) == 0
    return pa.table({
        "run": lists.column("run"), "part": lists.column("part"), "kind": pa.array([kind] * lists.num_rows), "data": pa.array(data, pa.binary()),
        "n": pa.array(np.where(first, n, 0)), "kinds": pa.array(np.where(first, kinds, 0)),
    })


def _count_words(lists: pa.Table) -> pa.Table:
    """How often training texts have each word, for every run's list."""
    found = [unpack(d, "u8", "u4") for d in lists.column("data").to_pylist()]
    words, place = np.unique(np.concatenate([np.cumsum(w, dtype=np.uint64) for w, _ in found]), return_inverse=True)
    counts = np.zeros(len(words), np.int64)
    np.add.at(counts, place, np.concatenate([n for _, n in found]))
    ends = np.cumsum([len(n) for _, n in found])[:-1]
    return _answers(lists, "words", [pack(counts[p]) for p in np.split(place, ends)], int(counts.sum()), int((counts > 0).sum()))


def _ask_trie(lists: pa.Table) -> pa.Table:
    """Build the trie of some contexts from all runs' lists, and look up each list in it."""
    found = []
    for data in lists.column("data").to_pylist():
        contexts, sizes, followers, n = unpack(data, "u8", "u4", "u4", "u4")
        found.append((np.cumsum(contexts, dtype=np.uint64), np.repeat(np.arange(len(sizes)), sizes), followers, n))
    trained = [n > 0 for *_, n in found]
    context, follower, n = (
        np.concatenate(c) for c in zip(*((c[of[t]], f[t], n[t]) for (c, of, f, n), t in zip(found, trained, strict=True)), strict=True)
    )
    order = np.lexsort((follower, context))
    context, follower, n = context[order], follower[order], n[order].astype(np.int64)
    new = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (follower[1:] != follower[:-1]))[: len(order)])
    n = np.add.reduceat(n, new) if len(new) else n
    trie = GramTrie.of(context[new], follower[new], n, TRIPLE_WEIGHT, 1 << CONTEXT_BITS)
    return _answers(lists, "grams", [pack(*trie.find(c.astype(np.int64), f, of)) for c, of, f, _ in found])


def _scores(run: dict, answers: list[dict], total: int, distinct: int, texts: int) -> pa.Table:
    """The scores of a run's texts from the answers to its two lists."""
    words, _ = unpack(run["words"], "u8", "u4")
    place = unpack(run["tokens"], "u4")[0]
    rows = run["rows"]
    sizes = np.array([r["n_tokens"] for r in rows], np.int64)
    of_kind = lambda kind: [a["data"] for a in sorted(answers, key=lambda a: a["part"]) if a["kind"] == kind]
    count = np.empty(len(words), np.int64)
    count[np.argsort(words)] = np.concatenate([unpack(d, "i8")[0] for d in of_kind("words")])
    rest, own = (np.concatenate(c) for c in zip(*(unpack(d, "u2", "u2") for d in of_kind("grams")), strict=True))
    grams = _Grams(words, place, sizes)
    rest, own = restored(rest)[grams.context_of[grams.of]], restored(own)[grams.of]

    # Each text has one gram more than tokens: that of the mark after its end.
    token = np.ones(len(own), bool)
    token[np.cumsum(sizes + 1) - 1] = False
    at = np.flatnonzero(token)
    known = count[place]
    single = (known + 1) / (total + distinct + 1)
    # A pair's count is that of the next gram's context; a word's count as a context is its own.
    pair = TRIPLE_WEIGHT / rest[at + 1] - TRIPLE_WEIGHT
    before = np.append(0, known[:-1])
    before[np.cumsum(sizes) - sizes] = texts
    double = (pair + PAIR_WEIGHT * single) / (before + PAIR_WEIGHT)
    p = own[at] + rest[at] * double
    text = np.repeat(np.arange(len(rows)), sizes)
    added = lambda values: pa.array(np.bincount(text, values, len(rows)))
    return pa.table({
        "doc_id": pa.array([r["doc_id"] for r in rows], pa.int64()), "held_out": pa.array([r["held_out"] for r in rows]),
        "n_tokens": pa.array(sizes), "n_known": added(known > 0).cast(pa.int64()), "train_tokens": pa.array(np.full(len(rows), total)),
        "base_score": added(np.log10(single)), "score": added(np.log10(p)),
    })


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all rows of ``docs`` by a model of those that are not ``held_out``.

    Tokens are words with A-Z lower-cased, then one end. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (log10, from single-token counts with one added to each) and ``score``
    (log10 probability by the trigram model, right to about 0.0002 a token). A null text is
    empty and has only its end; a row where ``held_out`` is null is trained on. Other
    columns are not used.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    runs = _runs(docs)
    size, texts = runs.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.size(F.filter("rows", lambda r: ~r["held_out"]))), F.lit(0))).first()
    bits = max(4, (size // TRIE_TOKENS).bit_length())
    words, grams = _lists(runs, bits)
    counted = saved(words.groupBy("part").applyInArrow(_count_words, ANSWER), "model")
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    answers = counted.union(grams.groupBy("part").applyInArrow(_ask_trie, ANSWER)).select("run", "part", "kind", "data")

    def finish(run: pa.Table, answers: pa.Table) -> pa.Table:
        return _scores(run.to_pylist()[0], answers.to_pylist(), total, distinct, texts)

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return runs.groupBy("run").cogroup(answers.groupBy("run")).applyInArrow(finish, schema)
