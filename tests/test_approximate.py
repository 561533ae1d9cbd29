"""Sketch-based queries against exact brute-force answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchweave.config import StudyConfig
from pitchweave.operators.cohort import pa_facts
from pitchweave.plans import common, study


@pytest.fixture(scope="module")
def sf001(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_sequence_estimate_is_close_to_exact(spark, data_root):
    data = f"{data_root}/sf0.1"
    got = {(r.pitcher, r.game_year): (r.sequences, r.approx_distinct) for r in study.approx_sequence_diversity(spark, data).collect()}
    seqs = common.sequences(spark, data, StudyConfig(), min_pitches=0)
    exact = {
        (r.pitcher, r.game_year): (r.n, r.d)
        for r in seqs.groupBy("pitcher", "game_year")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.array_join("tokens", " ")).alias("d"))
        .collect()
    }
    assert got.keys() == exact.keys() and got
    for k, (n, d) in exact.items():
        rows, approx = got[k]
        assert rows == n and approx <= n
        # Small groups are exact, others within 5%.
        assert abs(approx - d) <= (0 if d < 10 else 0.05 * d), (k, approx, d)


def test_length_quantiles_sit_at_their_ranks(spark, sf001):
    got = {(r.pitcher, r.game_year): (r.pas, r.p50, r.p90) for r in study.approx_pa_length_quantiles(spark, sf001).collect()}
    lengths: dict[tuple, list[int]] = {}
    for r in pa_facts(common.pitches(spark, sf001)).select("pitcher", "game_year", "last_pitch").collect():
        lengths.setdefault((r.pitcher, r.game_year), []).append(r.last_pitch)
    assert got.keys() == lengths.keys() and got
    for k, values in lengths.items():
        pas, p50, p90 = got[k]
        n = len(values)
        assert pas == n
        slack = n / 1000 + 1
        for q, v in ((0.5, p50), (0.9, p90)):
            below = sum(x < v for x in values)
            at_most = sum(x <= v for x in values)
            assert below <= q * n + slack and at_most >= q * n - slack, (k, q, v)
