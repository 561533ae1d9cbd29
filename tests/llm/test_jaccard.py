"""The similarity join against a comparison of every two documents."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from corpus import frame, words

from pitchweave.llm import jaccard
from pitchweave.llm.jaccard import one_of_each, similar_groups


def grams(text: str | None, n: int) -> frozenset:
    found = words(text, lower=True)
    if len(found) < n:
        return frozenset([tuple(found)] if found else [])
    return frozenset(tuple(found[k : k + n]) for k in range(len(found) - n + 1))


def groups(rows: list[tuple], n: int, percent: int) -> list[int]:
    """The number of each row's group, by comparing all pairs."""
    sets = [grams(r[1], n) for r in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_comparing_all_pairs(docs, rows, n, percent):
    found = groups(rows, n, percent)
    least = {g: min((r[0] for r, h in zip(rows, found, strict=True) if h == g and r[0] is not None), default=None) for g in found}
    expected = Counter((r[0], len(grams(r[1], n)), least[g]) for r, g in zip(rows, found, strict=True))
    assert Counter(map(tuple, similar_groups(docs, n=n, percent=percent).collect())) == expected


def test_one_row_of_each_group_stays(docs, rows):
    kept = one_of_each(docs, n=5, percent=80)
    assert kept.columns == docs.columns
    kept = [tuple(r) for r in kept.collect()]
    found = groups(rows, 5, 80)
    by_row = {(r[0], r[1]): g for r, g in zip(rows, found, strict=True)}
    filled = [by_row[r[0], r[1]] for r in kept if grams(r[1], 5)]
    assert sorted(filled) == sorted({g for r, g in zip(rows, found, strict=True) if grams(r[1], 5)})
    assert sum(not grams(r[1], 5) for r in kept) == len({r for r in rows if not grams(r[1], 5)})


def test_large_group_of_near_copies_is_one_component(spark):
    base = [f"w{k}" for k in range(150)]
    rows = [(k, " ".join([*base[: k % 150], f"x{k}", *base[k % 150 + 1 :]]), None, None, None, None, None) for k in range(400)]
    assert {r.component_id for r in similar_groups(frame(spark, rows), n=3, percent=90).collect()} == {0}


def test_near_copy_without_an_id_links_documents(spark):
    base = [f"w{k}" for k in range(100)]
    texts = [" ".join("x" if k in changed else w for k, w in enumerate(base)) for changed in ((), (20,), (20, 60))]
    docs = frame(spark, [(doc_id, text, None, None, None, None, None) for doc_id, text in zip((1, None, 2), texts, strict=True)])
    found = similar_groups(docs, n=3, percent=90).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(1, 1), (None, 1), (2, 1)}
    assert [r.doc_id for r in one_of_each(docs, n=3, percent=90).collect()] == [1]


def test_no_documents(no_docs):
    assert similar_groups(no_docs).collect() == []
    assert one_of_each(no_docs).collect() == []


def test_long_documents_that_share_a_passage_are_told_apart_before_their_sets_are_compared(spark, monkeypatch):
    shared = [f"s{k}" for k in range(150)]
    rows = [(doc, " ".join([*shared, *(f"{doc}-{k}" for k in range(850))]), None, None, None, None, None) for doc in range(2)]
    candidates, verified = [], jaccard._verified
    monkeypatch.setattr(jaccard, "gram_frequencies", lambda docs, n: np.zeros(1 << jaccard.FREQUENCY_BITS, np.int64))
    monkeypatch.setattr(jaccard, "_verified", lambda pairs, *more: candidates.append(pairs.count()) or verified(pairs, *more))
    found = similar_groups(frame(spark, rows), n=5, percent=80).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(0, 0), (1, 1)}
    assert candidates[0] > 0 and candidates[1] == 0


def test_whole_sets_of_unlike_long_documents_are_not_compared(spark, monkeypatch):
    shared = [f"s{k}" for k in range(600)]
    rows = [(doc, " ".join([*shared, *(f"{doc}-{k}" for k in range(3400 + 400 * doc))]), None, None, None, None, None) for doc in range(2)]
    candidates, saved = [], jaccard.saved
    monkeypatch.setattr(jaccard, "gram_frequencies", lambda docs, n: np.zeros(1 << jaccard.FREQUENCY_BITS, np.int64))
    monkeypatch.setattr(jaccard, "saved", lambda df, purpose: candidates.append((df.columns, out := saved(df, purpose))) or out)
    found = similar_groups(frame(spark, rows), n=5, percent=80).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(0, 0), (1, 1)}
    assert [out.count() for columns, out in candidates if columns == ["class", "grams"]] == [0, 0]


def test_two_documents_meet_once(spark, monkeypatch):
    rows = [(doc, " ".join([*(f"s{k}" for k in range(150)), *(f"{doc}-{k}" for k in range(100))]), None, None, None, None, None) for doc in range(2)]
    met, verified = [], jaccard._verified
    monkeypatch.setattr(jaccard, "_bits", lambda percent: 64)
    monkeypatch.setattr(jaccard, "gram_frequencies", lambda docs, n: np.zeros(1 << jaccard.FREQUENCY_BITS, np.int64))
    monkeypatch.setattr(jaccard, "_verified", lambda pairs, *more: met.append(pairs.count()) or verified(pairs, *more))
    assert {r.component_id for r in similar_groups(frame(spark, rows), n=5, percent=80).collect()} == {0, 1}
    assert met[0] > 0 and met[1] == 0


def test_parities_never_tell_more_difference_than_there_is():
    rng = np.random.default_rng(3)
    for size in (0, 1, 64, 65, 700, 5000):
        for other in (0, 1, 60, 900, 5000):
            both = np.unique(rng.integers(1 << 63, size=size + other, dtype=np.uint64))
            a, b = both[:size], both[size // 2 :]
            apart = jaccard.least_apart(jaccard.parities(a), jaccard.parities(b))
            assert apart <= len(np.setxor1d(a, b)) and (apart - len(a) - len(b)) % 2 == 0
            assert apart == jaccard.least_apart(jaccard.parities(b), jaccard.parities(a))
