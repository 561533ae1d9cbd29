"""Repeat removal against a search for every window of words."""

from __future__ import annotations

from collections import Counter

import pytest
from corpus import words

from pitchweave.llm.repeats import remove_repeats


@pytest.mark.parametrize("length", [50, 12])
def test_removed_words_equal_a_search_for_every_window(docs, rows, length):
    first: dict[tuple, int] = {}
    for doc_id, text, *_ in rows:
        found = words(text)
        for k in range(len(found) - length + 1 if doc_id is not None else 0):
            window = tuple(found[k : k + length])
            first[window] = min(first.get(window, doc_id), doc_id)
    expected = Counter()
    for doc_id, text, *_ in rows:
        found = words(text)
        gone = set()
        for k in range(len(found) - length + 1 if doc_id is not None else 0):
            if first[tuple(found[k : k + length])] < doc_id:
                gone.update(range(k, k + length))
        kept = " ".join(w for k, w in enumerate(found) if k not in gone)
        expected[doc_id, len(found), len(gone), kept] += 1
    assert Counter(map(tuple, remove_repeats(docs, length=length).collect())) == expected


def test_no_documents(no_docs):
    assert remove_repeats(no_docs).collect() == []
