"""Token alignment against whole texts, encoded and compared byte by byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corpus import frame
from pitchweave.llm.alignment import align_tokenizers, byte_level_alphabet

ODD = [
    "plain words, then  two spaces and\ttabs \n\n new lines ", "don't stop; it's 3.14159 été naïve   hard  space",
    "   wide 　 spaces  between", "日本語 の text 한국어 \U0001f600 ok", "marked ▁ text", "<|endoftext|> <s> </s> <unk> <0x41>",
    "x" * 3000, " ", "  ", "\n", "a", "tab\t endß next привет мир", "\x00 nul \x1f unit", "é combined", "ﬁ ligature ①",
]


def expected(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte = byte_level_alphabet()
    spell = lambda k: bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
    found, count = [], Counter()
    for text in texts:
        x = [(k, bytes(byte[c] for c in a.id_to_token(k))) for k in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        y = [(k, spell(k)) for k in b.encode(text or "")]
        links, groups = [], []
        if text and b"".join(s for _, s in x) == b"".join(s for _, s in y) == f" {text}".encode():
            i = j = at_x = at_y = 0
            group = ([], [])
            while i < len(x):
                links.append((x[i][0], y[j][0]))
                end_x, end_y = at_x + len(x[i][1]), at_y + len(y[j][1])
                if end_x <= end_y:
                    group[0].append(str(x[i][0]))
                if end_y <= end_x:
                    group[1].append(str(y[j][0]))
                if end_x == end_y:
                    groups.append("|".join(map(",".join, group)))
                    group = ([], [])
                if end_x <= end_y:
                    i, at_x = i + 1, end_x
                if end_y <= end_x:
                    j, at_y = j + 1, end_y
        else:
            x = y = []
        found.append((len(x), len(y), groups, links))
        count.update(set(links))
    highest = Counter()
    for (k, _), n in count.items():
        highest[k] = max(highest[k], n)
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return [
        (n_a, n_b, len(groups), len(links), digest(groups), sum(count[p] == highest[p[0]] for p in links), sum(count[p] for p in links))
        for n_a, n_b, groups, links in found
    ]


@pytest.mark.parametrize("fan_in", [512, 2])
def test_equals_whole_texts_compared_byte_by_byte(spark, rows, fan_in):
    odd = [(1000 + k, text, None, "a", 0, None, None) for k, text in enumerate(ODD)]
    every = [*rows, *odd]
    found = align_tokenizers(frame(spark, every, 7), fan_in=fan_in)
    want = [(r[0], *e) for r, e in zip(every, expected([r[1] for r in every]), strict=True)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_no_tokens_and_no_rows(spark, no_docs):
    assert align_tokenizers(no_docs).collect() == []
    empty = frame(spark, [(1, None, None, None, None, None, None), (None, "", None, None, None, None, None)], 2)
    assert {tuple(r)[1:] for r in align_tokenizers(empty).collect()} == {(0, 0, 0, 0, "", 0, 0)}
