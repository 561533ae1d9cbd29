"""Jobs that learn from the corpus: quality rules, the language model and the co-trained classifier."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from corpus import frame, words
from pyspark.sql import functions as F

from pitchweave.llm import cotraining, language_model, quality_rules
from pitchweave.llm.gram_trie import EliasFano, GramTrie, restored
from pitchweave.llm.kneser_ney import KneserNey, byte_keys
from pitchweave.llm.language_model import score_texts


def counts(text: str | None) -> tuple:
    found = words(text)
    windows = Counter(zip(found, found[1:], found[2:]))
    repeated = {k + j for k in range(len(found) - 2) if windows[tuple(found[k : k + 3])] > 1 for j in range(3)}
    lines, again = set(), 0
    for line in (text or "").split("\n"):
        if words(line):
            again += line in lines
            lines.add(line)
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated)


def test_quality_counts_equal_plain_counting(spark, docs, rows, no_docs):
    lines = [(900, "a b\nc\na b\n \n\na b\nc #|\n", "en", None, 1, None, None), (901, "é é é é | é é", None, None, None, None, None)]
    none = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality_rules.judge(docs.union(frame(spark, lines)), none)
    found = judged.collect()
    assert Counter((r.doc_id, *(r[c] for c in quality_rules.STATISTICS)) for r in found) == Counter((r[0], *counts(r[1])) for r in rows + lines)
    for r in found:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed)  # without labels there is no perplexity band
    assert judged.columns[: len(docs.columns)] == docs.columns
    assert quality_rules.judge(no_docs, none).collect() == []


def labelled(spark, n: int = 600):
    """Prose labelled good, and the same prose with symbols in it labelled bad."""
    rng = random.Random(8)
    rows, labels = [], []
    for k in range(n):
        found = ["".join(rng.choices(["an", "ber", "ca", "do", "e"], k=rng.randint(1, 3))) for _ in range(120)]
        bad = k % 4 == 0
        text = " ".join(w + rng.choice(["###", "$$$", "%%%"]) for w in found) if bad else " ".join(found)
        rows.append((k, text, "en", "web" if bad else "books", len(text), None, None))
        if k < n * 3 // 4:
            labels.append((k, int(not bad)))
    return frame(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int"), n * 3 // 4


def test_perplexity_bands_reject_unseen_noise_and_keep_unseen_prose(spark):
    docs, labels, seen = labelled(spark)
    unseen = [r for r in quality_rules.judge(docs, labels).collect() if r.doc_id >= seen]
    assert all(r.kept == (r.doc_id % 4 != 0) for r in unseen)


def test_parts_of_a_model_give_the_perplexities_of_the_whole(spark, monkeypatch):
    docs, labels, _ = labelled(spark, 200)
    docs = docs.union(docs.where("doc_id < 9")).union(frame(spark, [(900, None, "en", None, 0, None, None), (901, "an ber ca " * 30, None, None, 0, None, None)]))
    found = []
    for most in (10**6, 100):
        monkeypatch.setattr(quality_rules, "PART_GRAMS", most)
        rows = quality_rules.judge(docs, labels).select("doc_id", "kept", "perplexity").collect()
        found.append(sorted(((r.doc_id, r.kept, round(r.perplexity or 0, 6)) for r in rows)))
    assert len(quality_rules.fit_perplexity(docs)) > 3
    assert found[0] == found[1] and len(found[0]) == 211


def test_languages_with_few_labels_have_perplexity_bands(spark):
    docs, labels, _ = labelled(spark)
    rng = random.Random(9)
    rows, few = [], []
    for lang, syllables, good in (("de", ["ich", "un", "der", "sch", "o"], 40), ("fr", ["eau", "que", "il", "ou", "ais"], 8), (None, ["ko", "mi", "ta", "ru", "n"], 8)):
        for k in range(good + 20):
            found = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(120)]
            noise = k >= good + 10
            doc_id = 1000 + len(rows)
            rows.append((doc_id, " ".join(w + rng.choice(["###", "$$$", "%%%"]) * noise for w in found), lang, "noise" if noise else "prose", 0, None, None))
            if k < good:
                few.append((doc_id, 1))
    judged = quality_rules.judge(docs.union(frame(spark, rows)), labels.union(spark.createDataFrame(few, labels.schema)))
    wrong = judged.where("doc_id >= 1000 AND kept <> (source = 'prose')").select("doc_id", "lang", "source", "perplexity")
    assert wrong.collect() == []


def test_cotrained_classifier_tells_unseen_documents_apart(spark, docs, rows, no_docs):
    corpus, labels, seen = labelled(spark)
    unseen = [r for r in cotraining.classify(corpus, labels).collect() if r.doc_id >= seen]
    assert np.mean([r.kept == (r.doc_id % 4 != 0) for r in unseen]) >= 0.98
    assert cotraining.classify(docs, labels.limit(5)).where("kept AND score IS NULL").count() == len(rows)
    assert cotraining.classify(no_docs, labels).collect() == []


def test_kneser_ney_probabilities_add_up_to_one():
    text = np.frombuffer(b"the cat sat on the mat and the cat ate the rat " * 3 + b"that hat", np.uint8)
    keys, n = np.unique(byte_keys(text, np.full(len(text), 7, np.uint64)), return_counts=True)
    model = KneserNey.fit(keys, n)
    for context in (b"the ", b" cat", b"zzzz", b"xthe"):
        every = np.array([*context, 0], np.uint64)
        key = np.uint64(7)
        for b in every:
            key = key << np.uint64(8) | b
        total = np.exp(model.log_probabilities(key + np.arange(256, dtype=np.uint64)).astype(float)).sum()
        assert total == pytest.approx(1, abs=1e-4)


def places(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each number in a sorted array, or -1."""
    where = {int(v): k for k, v in enumerate(known)}
    return np.array([where.get(int(v), -1) for v in wanted])


@pytest.mark.parametrize(("n", "universe"), [(0, 9), (1, 1), (9, 9), (500, 10**6), (3000, 4000), (40, 10**12)])
def test_elias_fano_finds_what_a_sorted_array_finds(n, universe):
    rng = np.random.default_rng(n)
    values = np.unique(rng.integers(0, universe, n)) if universe > 10**4 else np.sort(rng.choice(universe, n, replace=False))
    wanted = np.concatenate([values, rng.integers(0, universe, 2000)])
    coded = EliasFano.of(values, universe)
    assert (coded.find(wanted) == places(values, wanted)).all()
    assert (coded.values(np.arange(len(values))) == values).all()


def test_trie_holds_every_follower_of_every_context():
    rng = np.random.default_rng(4)
    grams = Counter(zip(rng.integers(0, 300, 4000).tolist(), rng.integers(0, 50, 4000).tolist(), strict=True))
    keys = np.array(sorted(grams))
    trie = GramTrie.of(keys[:, 0], keys[:, 1].astype(np.uint32), np.array([grams[tuple(k)] for k in keys.tolist()]), 2.0, 1 << 48)
    often = Counter()
    for (context, _), n in grams.items():
        often[context] += n
    asked = [(c, f) for c in range(310) for f in range(52)]
    rest, own = trie.find(np.arange(310), np.array([f for _, f in asked], np.uint32), np.array([c for c, _ in asked]))
    assert restored(rest) == pytest.approx([2 / (often[c] + 2) for c in range(310)], rel=3e-4)
    assert restored(own) == pytest.approx([grams[g] / (often[g[0]] + 2) for g in asked], rel=3e-4)


def test_language_model_counts_and_improves_on_single_tokens(docs, rows, no_docs):
    held = lambda doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
    tokens = [(r[0], [*words(r[1], lower=True), "\n"]) for r in rows]
    known = Counter(t for doc_id, found in tokens for t in found if not held(doc_id))
    total = sum(known.values())
    scored = score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2).collect()
    base = lambda found: sum(math.log10((known[t] + 1) / (total + len(known) + 1)) for t in found)
    expected = Counter((d, held(d), len(f), sum(t in known for t in f), total, round(base(f), 5)) for d, f in tokens)
    assert Counter((*r[:5], round(r.base_score, 5)) for r in scored) == expected
    assert all(r.score < 0 for r in scored)
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored)
    assert score_texts(no_docs, F.lit(False)).collect() == []


@pytest.mark.parametrize("run_tokens", [language_model.RUN_TOKENS, 900])
def test_language_model_uses_every_pair_and_triple(docs, rows, monkeypatch, run_tokens):
    monkeypatch.setattr(language_model, "RUN_TOKENS", run_tokens)
    held = lambda doc_id: doc_id is not None and doc_id % 3 == 1
    texts = [(r[0], ["<", "<", *words(r[1], lower=True), "\n"]) for r in rows]
    triples = lambda found: list(zip(found, found[1:], found[2:]))
    training = [t for doc_id, found in texts if not held(doc_id) for t in triples(found)]
    single, double, triple = (Counter(t[3 - k :] for t in training) for k in (1, 2, 3))
    contexts = [Counter(t[3 - k : 2] for t in training) for k in (2, 3)]

    def probability(gram: tuple) -> float:
        p = (single[gram[2:]] + 1) / (len(training) + len(single) + 1)
        for k, n, context, weight in ((2, double, contexts[0], language_model.PAIR_WEIGHT), (3, triple, contexts[1], language_model.TRIPLE_WEIGHT)):
            p = (n[gram[3 - k :]] + weight * p) / (context[gram[3 - k : 2]] + weight)
        return p

    expected = sorted((doc_id or -1, sum(math.log10(probability(t)) for t in triples(found)), len(found)) for doc_id, found in texts)
    scored = sorted((r.doc_id or -1, r.score) for r in score_texts(docs, F.col("doc_id") % 3 == 1).collect())
    assert [s[0] for s in scored] == [e[0] for e in expected]
    # Quantised to one part in 4000.
    assert all(abs(s[1] - e[1]) <= 3e-4 * e[2] for s, e in zip(scored, expected, strict=True))
