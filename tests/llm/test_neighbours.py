"""Nearest neighbours against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from pitchweave.llm.neighbours import VantageTree, nearest_neighbours


def vectors(n: int) -> list[tuple]:
    rng = np.random.default_rng(n)
    rows = [(k, [float(np.float32(x)) for x in rng.normal(0, 1, 6)]) for k in range(n)]
    same = rows[1][1]
    odd = [None, [], [0.0] * 6, [float("nan")] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("inf")] + [1.0] * 5]
    return [*rows, *[(n + k, same) for k in range(30)], *[(n + 100 + k, v) for k, v in enumerate(odd)], (None, same)]


def test_exact_search_equals_all_products_and_breaks_ties_by_id(spark):
    rows = vectors(300)
    df = spark.createDataFrame(rows, "vec_id long, vector array<float>").repartition(3)
    found: dict[int, list] = {}
    for r in nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, round(r.score, 9)))
    usable = {k: np.array(v) for k, v in rows if k is not None and k < 400}
    for query in (k for k in usable if k % 20 == 0):
        scores = sorted((-round(float(usable[query] @ v), 9), k) for k, v in usable.items() if k != query)[:7]
        assert found.pop(query) == [(i + 1, k, -s) for i, (s, k) in enumerate(scores)]
    assert not found


def test_fewer_rows_than_neighbours_and_none(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (20, [0.5, 0.5])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in nearest_neighbours(df, df.where("vec_id = 20")).collect()] == [(20, 1, 1, 0.5)]
    assert nearest_neighbours(df.limit(0), df).collect() == []


@pytest.mark.parametrize(("slack", "recall"), [(1.0, 1.0), (3.0, 0.9)])
def test_recall_of_relaxed_search(slack, recall):
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 1, (20, 32))
    points = (centres[rng.integers(0, 20, 4000)] + rng.normal(0, 0.3, (4000, 32))).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = VantageTree(np.arange(4000), points, float(np.linalg.norm(points.astype(float), axis=1).max()), 1)
    found = tree.search(points[:100].astype(float), 10, slack)
    best = np.argsort(-(points[:100] @ points.T), axis=1)[:, :10]
    hits = [len({int(tree.ids[p][0]) for p in row} & set(b.tolist())) for row, b in zip(found, best, strict=True)]
    assert np.mean(hits) / 10 >= recall - 1e-3
