"""The corpus pipeline, stage by stage, and its parts that other operators share."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from pitchweave.llm.components import components
from pitchweave.llm.text import batch_words, windows


def test_stages_keep_the_columns_and_the_last_one_packs(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        docs = stage(spark, docs, f"{data_root}/sf0.001").cache()
        if name in ("quality rules", "n-gram Jaccard join"):
            assert 0.5 * before < docs.count() < before
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(docs.columns)


def test_components_equal_a_search(spark):
    rng = random.Random(6)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(k, k + 1) for k in range(500, 560)]
    root = {n: n for pair in links for n in pair}
    for _ in range(80):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    linked = {n for a, b in links if a != b for n in (a, b)}
    found = components(spark.createDataFrame([*links, (None, 3)], "a long, b long"))
    assert sorted(map(tuple, found.distinct().collect())) == sorted((n, root[n]) for n in linked)


def test_words_and_windows_of_odd_texts():
    texts = ["a  b\tA", None, "", "x", "y\n", " z z", "a b", "é" * 40000, "b a"]
    found = batch_words(pa.array(texts))
    assert np.diff(found.first).tolist() == [len((t or "").encode().split()) for t in texts]
    hashes, lower = found.hashes(), found.hashes(lower=True)
    assert hashes[0] == hashes[6] and hashes[0] != hashes[2] and lower[0] == lower[2]
    pairs = windows(hashes, 2)
    assert pairs[0] == pairs[6] and pairs[0] != pairs[9 - 1]
    assert len(windows(hashes[:1], 2)) == 0
