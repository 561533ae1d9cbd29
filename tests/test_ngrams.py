"""Token n-grams of merged sequences: short sequences, repeats within one PA."""

from __future__ import annotations

from pitchweave.operators.sequences import ngram_outcomes
from pitchweave.plans import study


def test_patterns_count_pas_once_and_skip_short_sequences(spark):
    # Made-up merged sequences: a repeated pattern in one PA, a two-token PA, an empty PA.
    rows = [
        (1, 1, "a", 1, ["FF_0", "FF_0", "FF_0", "FF_0"]),
        (1, 2, "b", 0, ["FF_0", "FF_0", "FF_0", "SL_1"]),
        (2, 1, "c", 1, ["SL_1", "CH_0"]),
        (2, 2, "d", 0, []),
    ]
    merged = spark.createDataFrame(rows, "game_pk bigint, at_bat_number int, pa_id string, outcome int, tokens array<string>")
    got = {r.pattern: (r.pas, r.occurrences, r.outs, r.out_rate) for r in ngram_outcomes(merged, 3).collect()}
    assert got == {
        "FF_0 FF_0 FF_0": (2, 3, 1, 0.5),
        "FF_0 FF_0 SL_1": (1, 1, 0, 0.0),
    }


def test_trigrams_cover_every_pa_long_enough(spark, data_root):
    df = study.pitch_trigram_outcomes(spark, f"{data_root}/sf0.01")
    assert df.count() > 0
    assert df.where("pas < 1 OR occurrences < pas OR outs > pas").count() == 0
