"""Quality rules for documents: simple counts, and the perplexity of an n-gram model.

Spark counts byte n-grams in documents labelled as good. A modified Kneser-Ney model made
from the counts gives every document a perplexity, and each language has a band of
perplexities that good documents keep to. Text above the band is noise or markup; text
below it repeats itself. Bands are set on good documents that the model has not seen. In
languages with few of those, every good document is measured by a model of the others.

The model holds every n-gram. Tasks hold one part of it at a time: a small model is one part,
and the texts then need no shuffle; with more parts, each adds up its share of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchweave.llm.kneser_ney import GROUPS, ORDER, KneserNey, byte_keys, fit_parts, part_of
from pitchweave.llm.store import saved
from pitchweave.llm.text import batch_words, mix, small_batches, utf8, windows
from pitchweave.operators.joins import join_small

# N-grams in one part of the model, about: 12 bytes each in every task. It changes no perplexity.
PART_GRAMS = 4_000_000
# A spread needs this many unseen good documents, of one language or else of all. A band reaches so
# many spreads beyond their median, or half-way to the documents labelled as bad.
MIN_UNSEEN = 20
FOLDS = 5
SPREADS = 8.0
# Bytes scored at once.
BLOCK = 1 << 20

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _languages(batch: pa.RecordBatch, lengths: np.ndarray) -> np.ndarray:
    """24 bits of the hash of each byte's language; a null language is one of its own."""
    names = batch.column("lang").cast(pa.string()).dictionary_encode()
    codes = [int.from_bytes((x or "").encode()[:8].ljust(8, b"\0"), "little") for x in names.dictionary.to_pylist()] + [0]
    codes = mix(np.array(codes, np.uint64)) >> np.uint64(40)
    return np.repeat(codes[names.indices.fill_null(len(codes) - 1).to_numpy()], lengths)


def _text_keys(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of keys with each key's text; n-grams lie within one text."""
    data, bounds = utf8(batch.column("text"))
    languages = _languages(batch, np.diff(bounds))
    texts = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
    for a in range(0, len(data), BLOCK):
        b = a + BLOCK + ORDER - 1
        keys = byte_keys(data[a:b], languages[a:b])
        inside = texts[a : a + len(keys)] == texts[a + ORDER - 1 : a + ORDER - 1 + len(keys)]
        yield keys[inside], texts[a : a + len(keys)][inside]


def fit_perplexity(good: DataFrame) -> list[Broadcast]:
    """The parts of the model of the ``text`` and ``lang`` of ``good``; none without any text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *(k for k, _ in _text_keys(batch))]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["gram", "n"])

    counts = saved(
        good.select("text", "lang").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "grams"
    )
    parts = -(-counts.count() // PART_GRAMS)
    # The same parts as those of ``part_of``.
    before_last = F.shiftrightunsigned("gram", 40) * 65536 + F.shiftrightunsigned("gram", 8).bitwiseAND(65535)

    def load(i: int) -> tuple[np.ndarray, np.ndarray]:
        part = counts if parts == 1 else counts.where(before_last % GROUPS % parts == i)
        part = part.select("gram", "n").toArrow()
        return part["gram"].to_numpy().view(np.uint64), part["n"].to_numpy()

    return [good.sparkSession.sparkContext.broadcast(levels) for levels in (fit_parts(load, parts) if parts else ())]


def text_statistics(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """The counts that the simple rules use, for each text of a batch."""
    words = batch_words(batch.column("text"))
    data, bounds, first = words.data, words.bounds, words.first
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])
    space = np.zeros(256, bool)
    space[[32, 9, 10, 11, 12, 13]] = True
    odd = np.zeros(256, bool)
    odd[list(SYMBOLS.encode())] = True

    of_word = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    threes = windows(words.hashes(), 3)
    inside = of_word[: len(threes)] == of_word[2:] if len(threes) else np.zeros(0, bool)
    _, group, often = np.unique(_of_text(threes[inside], of_word[: len(threes)][inside]), return_inverse=True, return_counts=True)
    covered = np.zeros(len(of_word), bool)
    at = np.flatnonzero(inside)[often[group] > 1]
    for k in range(3):
        covered[at + k] = True

    breaks = np.flatnonzero(data == 10)
    ends = np.sort(np.concatenate([breaks, bounds[1:]]))
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    of_line = np.searchsorted(bounds, starts, "right") - 1
    _, earliest = np.unique(_of_text(words.spans(starts, ends), of_line), return_index=True)
    lines = np.bincount(of_line, minlength=len(bounds) - 1)
    return {
        "n_words": np.diff(first),
        "word_chars": per_text(~space[data] & (data & 0xC0 != 0x80)),
        "n_symbols": per_text(odd[data]),
        "n_dup_lines": lines - np.bincount(of_line[earliest], minlength=len(lines)),
        "n_repeat_words": np.bincount(of_word[covered], minlength=len(bounds) - 1),
    }


def _of_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    return mix(hashes + mix(text.astype(np.uint64)))


def _log_likelihoods(batch: pa.RecordBatch, levels: list, part: int = 0, parts: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the log-probabilities of each text's n-grams that belong to a part of the model, and their number."""
    model, total, n = KneserNey(levels), np.zeros(batch.num_rows), np.zeros(batch.num_rows)
    for keys, texts in _text_keys(batch):
        if parts > 1:
            own = part_of(keys, parts) == part
            keys, texts = keys[own], texts[own]
        total += np.bincount(texts, model.log_probabilities(keys), batch.num_rows)
        n += np.bincount(texts, minlength=batch.num_rows)
    return total, n


def _with_entropy(docs: DataFrame, model: list[Broadcast]) -> DataFrame:
    """Add ``_entropy``, the mean negative log-probability of a text's n-grams, if the model has several parts.

    Every part reads the texts and sends one number for each different text, so repeated texts meet in no task.
    """
    if len(model) < 2:
        return docs.withColumn("_entropy", F.lit(None).cast("double"))
    parts = len(model)
    text = [F.coalesce("text", F.lit("")), F.col("lang").isNull(), F.coalesce("lang", F.lit(""))]
    keyed = docs.withColumn("_text_1", F.xxhash64(*text)).withColumn("_text_2", F.xxhash64(F.lit("second"), *text))
    keys = ["_text_1", "_text_2"]

    def measured(i: int) -> DataFrame:
        levels = model[i]

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                total, n = _log_likelihoods(batch, levels.value, i, parts)
                yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), pa.array(total), pa.array(n)], names=[*keys, "total", "n"])

        own = keyed.select(*keys, "text", "lang").mapInArrow(measure, "_text_1 long, _text_2 long, total double, n double")
        return own.groupBy(*keys).agg(F.max("total").alias("total"), F.max("n").alias("n"))

    sums = reduce(DataFrame.union, map(measured, range(parts))).groupBy(*keys)
    entropy = sums.agg(F.try_divide(-F.sum("total"), F.sum("n")).alias("_entropy"))
    return keyed.join(entropy, keys, "left").drop(*keys)


def _entropies(batch: pa.RecordBatch, whole: Broadcast | None) -> np.ndarray:
    """Logarithm of the perplexity per byte of each text; NaN for a text shorter than one n-gram.

    ``whole`` is a model of one part; otherwise ``_entropy`` holds what is known.
    """
    if whole is None:
        return batch.column("_entropy").cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    total, n = _log_likelihoods(batch, whole.value)
    with np.errstate(invalid="ignore"):
        return -total / n


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _failed(found: dict[str, np.ndarray]) -> np.ndarray:
    return (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])


def _measured(docs: DataFrame, model: list[Broadcast]) -> DataFrame:
    """``lang``, ``good`` and the logarithm ``p`` of the perplexity of all documents that pass the simple rules."""
    whole = model[0] if len(model) == 1 else None

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            passed = batch.filter(pa.array(~_failed(text_statistics(batch))))
            yield pa.RecordBatch.from_arrays([passed.column("lang"), passed.column("good"), pa.array(_entropies(passed, whole))], names=["lang", "good", "p"])

    return _with_entropy(docs.select("text", "lang", "good"), model).mapInArrow(measure, "lang string, good int, p double")


def _cross_measured(good: DataFrame, model: list[Broadcast]) -> DataFrame:
    """Like ``_measured`` for good documents of small languages, each by a model of the other folds.

    Those that ``model`` is made from are more familiar to it than others; they are measured
    by it as well and have 2 as ``good``.
    """
    out = _measured(good.where("fold > 0").withColumn("good", F.lit(2)), model)
    for k in range(1, FOLDS):
        others = fit_perplexity(good.where(F.col("fold") != k))
        if others:
            # Without other documents of its language, a text has the perplexity of random bytes.
            out = out.union(_measured(good.where(F.col("fold") == k), others).where(F.col("p") < np.log(255)))
    return out


def fit_bands(docs: DataFrame, labels: DataFrame) -> tuple[list[Broadcast], dict[str | None, tuple[float, float]]]:
    """The model of good documents, and each language's lowest and highest accepted perplexity."""
    labelled = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("good"))
    labelled = join_small(docs.select("doc_id", "text", "lang"), labelled, "doc_id", bound_rows=labelled.count())
    labelled = labelled.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("unseen")), F.lit(FOLDS)))
    model = fit_perplexity(labelled.where("good = 1 AND fold > 0"))
    if not model:
        return [], {}
    measured = saved(_measured(labelled.where("good = 0 OR fold = 0"), model).where(F.col("p") < np.log(255)), "bands")
    large = [r["lang"] for r in measured.where("good = 1").groupBy("lang").count().where(F.col("count") >= MIN_UNSEEN).collect()]
    in_large = F.coalesce(F.col("lang").isin([x for x in large if x is not None]), F.lit(None in large))
    small = saved(labelled.where((F.col("good") == 1) & ~in_large), "bands")
    if not small.isEmpty():
        measured = saved(measured.union(_cross_measured(small, model)), "bands")

    of = lambda label: F.when(F.col("good") == label, F.col("p"))
    part = lambda label, *shares: F.percentile_approx(of(label), list(shares), 1000)
    edges = measured.groupBy("lang").agg(
        part(1, 0.1, 0.5, 0.9, 0.99).alias("good"), part(0, 0.05).alias("bad"), F.min(of(2)).alias("familiar"),
        F.count(of(1)).alias("n"), F.count(of(0)).alias("n_bad"), F.coalesce(F.var_samp(of(1)), F.lit(0.0)).alias("variance"),
    )
    edges = edges.where("n > 0").collect()
    freedom = sum(r["n"] - 1 for r in edges)
    pooled = (sum((r["n"] - 1) * r["variance"] for r in edges) / max(freedom, 1)) ** 0.5
    bands = {}
    for r in edges:
        low, middle, high, top = r["good"]
        if r["n"] < MIN_UNSEEN and freedom < MIN_UNSEEN:
            continue
        reach = SPREADS * max((high - low) / 2.56 if r["n"] >= MIN_UNSEEN else pooled, 0.01)
        apart = min(r["n"], r["n_bad"]) >= MIN_UNSEEN and r["bad"][0] > top
        least = middle - reach if r["familiar"] is None else min(middle, r["familiar"]) - reach
        bands[r["lang"]] = (np.exp(least), np.exp((top + r["bad"][0]) / 2 if apart else middle + reach))
    return model, bands


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its counts, ``perplexity``, ``base_failed`` and ``kept``.

    A row fails the simple rules with fewer than ``MIN_WORDS`` words, or if more than
    ``MAX_REPEATED_PERCENT`` of its words stand in three-word windows that recur. The
    others are kept unless their perplexity lies outside their language's band. A language
    with few good documents has a band as wide as is usual in all languages; one with none
    to compare has no band. Null texts have no words;
    a null language counts as a language; repeated rows and all columns of ``docs`` stay,
    with those of clashing names replaced.
    """
    model, bands = fit_bands(docs, labels)
    whole = model[0] if len(model) == 1 else None
    names = [f.name for f in docs.schema if f.name not in {*STATISTICS, "perplexity", "base_failed", "kept"}]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = text_statistics(batch)
            p = np.exp(_entropies(batch, whole))
            low, high = np.array([bands.get(x, (0, np.inf)) for x in batch.column("lang").to_pylist()]).T
            failed = _failed(found)
            kept = ~failed & ~(p < low) & ~(p > high)
            new = [pa.array(found[s], pa.int64()) for s in STATISTICS]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), *new, pa.array(p, from_pandas=True), pa.array(failed), pa.array(kept)],
                names=[*names, *STATISTICS, "perplexity", "base_failed", "kept"],
            )

    schema = docs.select(*names).schema
    for name in STATISTICS:
        schema = schema.add(name, "long")
    return _with_entropy(docs.select(*names), model).mapInArrow(apply, schema.add("perplexity", "double").add("base_failed", "boolean").add("kept", "boolean"))
