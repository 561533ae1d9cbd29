"""Collocations against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from corpus import LOWER, frame
from pitchweave.llm.phrases import collocations


def phrase_rows(seed: int = 9) -> list[tuple]:
    """Made-up texts in three languages, with set phrases, ties, repeats and odd rows."""
    rng = random.Random(seed)
    words = ["a", "Of", "in", "the", "É", "é", "-", "x" * 90, *(f"w{k}" for k in range(40))]
    fixed = ["New York City", "once upon a time there", "red red red", "by and large"]
    rows = []
    for k in range(150):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randrange(90))]
        text = "".join(p + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "\x0b", "! "]) for p in parts)
        rows.append((k, text, rng.choice(["en", "en", "en", "de", None]), "a", 0, None, None))
    odd = [None, "", " . ", "the the the the the the the", "the\x00the a b", "red " * 5000]
    rows += [(200 + k, t, lang, None, None, "x", 1) for k, t in enumerate(odd) for lang in ("en", None, "und")]
    return [*rows, *rows[:20], *[rows[5]] * 30]


def expected(rows: list[tuple], least: int, longest: int, top: int) -> list[tuple]:
    f, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            f.update((lang, *words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    candidates = {p: a for p, a in f.items() if a >= least and len(p) > 2}
    inner = {
        (p[0], *p[i : i + n]) for p, a in candidates.items() for n in range(2, len(p) - 1) for i in range(1, len(p) - n + 1)
        if f[(p[0], *p[i : i + n])] <= a
    }
    found = []
    for p, a in candidates.items():
        if p not in inner:
            n = total[p[0]]
            cuts = [(f[p[: k + 1]], f[(p[0], *p[k + 1 :])], k) for k in range(1, len(p) - 1)]
            score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for x, y, k in cuts)
            found.append((p[0], -score, -a, " ".join(p[1:]).encode(), left, right, n))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return out


@pytest.mark.parametrize("least, longest, top, bits", [(12, 5, 60, 64), (12, 5, 60, 9), (3, 4, 2000, 64), (1, 2, 9, 64)])
def test_equals_plain_counting_even_if_fingerprints_collide(spark, least, longest, top, bits):
    rows = phrase_rows()
    found = collocations(frame(spark, rows, 4), min_count=least, max_words=longest, top=top, fingerprint_bits=bits)
    want = expected(rows, least, longest, top)
    assert want and sorted(map(tuple, found.collect())) == want


def test_no_frequent_phrase_and_no_rows(spark, no_docs):
    assert collocations(no_docs).collect() == []
    assert collocations(frame(spark, phrase_rows()[:3], 1), min_count=10_000).collect() == []
