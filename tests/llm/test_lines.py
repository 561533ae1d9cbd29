"""Removal of common lines against a plain search through all lines."""

from __future__ import annotations

from collections import defaultdict

import pytest

from corpus import LOWER, frame
from pitchweave.llm.lines import remove_repeated_lines

SPACE = " \t\n\v\f\r"


def line_rows() -> list[tuple]:
    """Made-up documents of lines that few, several or most of them hold."""
    licence = "This Text may be copied by anyone who keeps this very line"
    menu = "home | about | contact | imprint | search | help | sign in"
    accents = "é" * 39
    rows = []
    for k in range(60):
        own = f"line number {k} belongs to this document and to no other one"
        parts = [own, "short line", accents, accents + "e"]
        if k % 3:
            parts.append(f"\t {licence.upper() if k % 2 else licence} \r")
        if k % 15 == 0:  # four documents: one too few
            parts.append(menu)
        if k % 12 == 0:  # five documents, twice in each
            parts += [menu + "!", "", menu + "! "]
        rows.append((k, "\n".join(parts), "en", "a", 0, None, None))
    texts = [None, "", "\n", licence, licence + "\n" + licence, f"{licence}\n" * 3, "x" * 50_000 + "\n" + licence, licence[:40] + "\n"]
    rows += [(100 + k, t, None, None, None, "x", 1) for k, t in enumerate(texts)]
    return [*rows, rows[2], rows[2], (3, menu + "?", "en", "a", 0, None, None), (None, licence, "en", "a", 0, None, None)]


def expected(rows: list[tuple], least: int, documents: int) -> list[tuple]:
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= least:
                holders[key(line)].add(doc)
    out = []
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        held = [holders.get(key(line), ()) if doc is not None else () for line in lines]
        kept = [line for line, h in zip(lines, held, strict=True) if len(h) < documents or doc == max(h)]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("filter_bits", [27, 6])
def test_equals_plain_search_however_full_the_filters_are(spark, filter_bits):
    rows = line_rows()
    found = remove_repeated_lines(frame(spark, rows, 5), filter_bits=filter_bits)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows, 40, 5)


def test_other_limits_and_prose(spark, rows, docs):
    found = remove_repeated_lines(docs, least=3, documents=2)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows, 3, 2)


def test_empty_table(spark, no_docs):
    assert remove_repeated_lines(no_docs).collect() == []
