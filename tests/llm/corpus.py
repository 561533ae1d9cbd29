"""Documents made up for the tests: near and exact copies, shared passages, and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(seed: int = 3) -> list[tuple]:
    """Rows of ``SCHEMA``; ``row`` and ``size`` are extra columns whose names operators use themselves."""
    rng = random.Random(seed)
    syllables = ["an", "be", "Ch", "der", "ez", "fo", "gé", "hu", "in", "ka"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 3)))
    prose = lambda n: [word() for _ in range(n)]
    passage = prose(70)
    texts: list[str | None] = [" ".join(prose(rng.randint(55, 200))) for _ in range(30)]
    texts += [texts[0], texts[0], texts[1], None, None, "", " \n\t", "one", "Two words", "two WORDS"]
    for _ in range(12):  # near copies of one text
        words = texts[2].split()
        words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    for _ in range(8):  # a passage in different surroundings
        texts.append(" ".join([*prose(rng.randint(0, 60)), *passage, *prose(rng.randint(0, 60))]))
    texts += ["again " * 300, "again " * 120 + "over", " ".join(prose(6000)), "a  b\r\nc\x0bd\x0ce  f"]
    rng.shuffle(texts)
    rows = [(k, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", None]), len(t or ""), "x", 1) for k, t in enumerate(texts)]
    repeated = [rows[3], rows[3], (5, "another text under the same id", "en", "b", 30, None, None)]
    return [*rows, *repeated, (None, texts[2], "en", "c", 0, None, None), (None, None, None, None, None, None, None)]


def frame(spark, rows: list[tuple], partitions: int = 3):
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def words(text: str | None, lower: bool = False) -> list[str]:
    data = (text or "").translate(LOWER) if lower else text or ""
    return [w.decode() for w in data.encode().split()]
