"""What extension is worth: chains, intervals, fair rates and patterns against plain versions."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hand_fixture import pitch_rows, write_feed
from pitchweave.config import StudyConfig
from pitchweave.operators.patterns import gapped_patterns
from pitchweave.operators.resampling import redrawn_interval
from pitchweave.operators.shrinkage import fit_rates
from pitchweave.plans import effects, feed


def test_count_values_of_a_small_chain(spark, tmp_path):
    # From 0-0, half of the PAs end at once in an out; the others go on to 0-1 and end there, one of two in an out.
    pas = [(1, "FF:X", "field_out", {}), (2, "FF:X", "field_out", {}), (3, "FF:S FF:X", "field_out", {}), (4, "FF:S FF:X", "single", {})]
    folder = write_feed(spark, str(tmp_path), pitch_rows(pas))
    found = {(r[0], r[1]): tuple(r)[2:] for r in effects.count_values(spark, folder).collect()}
    assert found == {(0, 0): (4, pytest.approx(0.75), pytest.approx(1.5)), (0, 1): (2, pytest.approx(0.5), pytest.approx(1.0))}


def test_count_values_average_to_all_plate_appearances(spark, data_root):
    folder = f"{data_root}/sf0.001"
    values = {(r[0], r[1]): r for r in effects.count_values(spark, folder).collect()}
    facts = feed.pa_outcome_labels(spark, folder).toPandas()
    pitches = effects.common.pitches(spark, folder, columns=("balls", "strikes")).toPandas().sort_values("pitch_number")
    first = pitches.groupby(["game_pk", "at_bat_number"])[["balls", "strikes"]].first().itertuples(index=False)
    starts = [values[tuple(c)] for c in first]
    assert np.mean([r["out_probability"] for r in starts]) == pytest.approx(facts["outcome"].mean())
    assert np.mean([r["expected_pitches"] for r in starts]) == pytest.approx(len(pitches) / len(facts))


def test_interval_is_close_to_plain_resampling_of_games():
    rng = np.random.default_rng(5)
    cases = rng.integers(1, 6, 60)
    successes = rng.binomial(cases, rng.beta(4, 2, 60))
    games = [*zip(cases, successes, strict=True), *[(0, 0)] * 40]
    plain = []
    for _ in range(20_000):
        n, k = np.sum([games[i] for i in rng.integers(0, 100, 100)], axis=0)
        plain.append(k / n)
    kinds = Counter(games[:60])
    columns = np.array([(n, k, m) for (n, k), m in kinds.items()]).T
    found = redrawn_interval(*columns, total=100, draws=2000, share=0.95, seed=[1])
    want = np.quantile(plain, [0.025, 0.975])
    assert np.abs(np.array(found) - want).max() < (want[1] - want[0]) / 10


def test_intervals_hold_every_rate_of_the_reports(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {(r["source"], r["group_key"]): r for r in effects.out_rate_intervals(spark, folder).collect()}
    again = {(r["source"], r["group_key"]): r for r in effects.out_rate_intervals(spark, folder).collect()}
    assert found == again
    reports = {
        "out_rate_by_extension_length": (["extended_pa_length"], "out_rate"),
        "handedness_extension_rates": (["p_throws", "stand"], "out_rate"),
        "extension_rate_by_pitcher_season": (["pitcher", "game_year"], "extended_out_rate"),
        "batter_extension_profile": (["batter"], "extended_out_rate"),
    }
    rates = {}
    for source, (keys, rate) in reports.items():
        for r in getattr(feed, source)(spark, folder).where(f"{rate} IS NOT NULL").collect():
            rates[source, "_".join(str(r[k]) for k in keys)] = r[rate]
    assert {k: r["out_rate"] for k, r in found.items()} == pytest.approx(rates)
    assert all(0 <= r["lower"] <= r["upper"] <= 1 for r in found.values())


def _tables(outs: np.ndarray, cases: np.ndarray) -> list[np.ndarray]:
    return [np.array([(x > i).sum() for i in range(x.max())]) for x in (outs, cases - outs, cases)]


def test_fitted_distribution_is_the_likeliest_and_recovers_simulated_players():
    rng = np.random.default_rng(8)
    cases = rng.integers(1, 300, 4000)
    outs = rng.binomial(cases, rng.beta(30, 20, 4000))
    fit = fit_rates(*_tables(outs, cases))
    assert fit.mean == pytest.approx(0.6, abs=0.01) and fit.weight == pytest.approx(50, rel=0.15)

    def likelihood(a: float, b: float) -> float:
        beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
        return sum(beta(a + k, b + n - k) - beta(a, b) for k, n in zip(outs.tolist(), cases.tolist(), strict=True))

    best = likelihood(fit.a, fit.b)
    assert all(likelihood(fit.a * x, fit.b * y) < best for x in (0.98, 1, 1.02) for y in (0.98, 1, 1.02) if (x, y) != (1, 1))


@pytest.mark.parametrize(
    "outs, cases, mean, weight",
    [
        ([1, 1, 0, 1], [1, 1, 1, 1], 0.75, math.inf),  # one case each tells nothing about differences
        ([5, 5, 5], [10, 10, 10], 0.5, math.inf),
        ([9, 0, 8], [9, 7, 8], None, 0.0),  # all or nothing
        ([3, 4], [3, 4], 1.0, math.inf),
        ([0, 0], [3, 4], 0.0, math.inf),
    ],
)
def test_distributions_at_the_limits(outs, cases, mean, weight):
    fit = fit_rates(*_tables(np.array(outs), np.array(cases)))
    assert fit.weight == weight and (mean is None or fit.mean == pytest.approx(mean))


def test_shrunken_rates_lie_between_own_and_common_rate(spark, data_root):
    rows = effects.shrunken_out_rates(spark, f"{data_root}/sf0.01").collect()
    for role in ("pitcher", "batter"):
        own = [r for r in rows if r["role"] == role]
        common = sum(r["outs"] for r in own) / sum(r["extended"] for r in own)
        assert own and all(abs(r["shrunken_rate"] - common) <= abs(r["out_rate"] - common) + 0.02 for r in own)


def test_gapped_patterns_equal_an_exhaustive_search(spark):
    rng = np.random.default_rng(2)
    rows = [(rng.choice(["FF_0", "FF_1", "SL_0", "NA_0"], rng.integers(0, 8)).tolist(), int(rng.integers(0, 2))) for _ in range(300)]
    want: Counter = Counter()
    for tokens, outcome in rows:
        held = {p for n in range(2, len(tokens) + 1) for p in combinations(tokens, n)}
        want.update((p, k) for p in held for k in ("pas", *["outs"] * outcome))
    frame = spark.createDataFrame(rows, "tokens array<string>, outcome int").repartition(3)
    found = {tuple(r["pattern"]): (r["pas"], r["outs"]) for r in gapped_patterns(frame, min_support=0.05).collect()}
    assert found == {p: (n, want[p, "outs"]) for (p, k), n in want.items() if k == "pas" and n >= 15}
    assert gapped_patterns(frame.where("false")).collect() == []


def test_patterns_of_the_feed_are_named_and_rated(spark, data_root):
    rows = effects.gapped_token_patterns(spark, f"{data_root}/sf0.001", StudyConfig(min_pitches=0), min_support=0.1).collect()
    assert rows and all(r["length"] == len(r["pattern"].split(" ")) and r["out_rate"] == r["outs"] / r["pas"] for r in rows)
