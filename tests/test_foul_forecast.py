"""Foul forecasts: traits from what was known by then, models of earlier seasons only, and a planted habit found."""

from __future__ import annotations

import random

import pytest

from pitchweave.models import foul_forecast as ff

SCHEMA = (
    "game_pk long, at_bat_number int, pitch_number int, game_year int, pitcher long, batter long, balls int, strikes int, "
    "p_throws string, stand string, pitch_type string, zone int, release_speed double, description string"
)


def _made_up_pitches(seasons=(2020, 2021, 2022), size=1500):
    """Plate appearances made up for the test: fastballs are fouled off far more often than other pitches."""
    draw = random.Random(5)
    rows = []
    for season in seasons:
        for pa in range(size):
            for number in range(1, draw.randint(2, 5)):
                kind = draw.choice(["FF", "CH", None])
                fouled = draw.random() < (0.6 if kind == "FF" else 0.1)
                hands = draw.choice("LR"), draw.choice(["L", "R", None])
                speed = draw.choice([None, 78.0, 90.5, 99.0, float("nan")])
                rows.append(
                    (season, pa, number, season, pa % 7, pa % 50, draw.randint(0, 3), 2, *hands, kind, draw.choice([None, 5, 14]), speed,
                     "foul" if fouled else draw.choice(["ball", None]))
                )
    return rows


@pytest.fixture(scope="module")
def rows():
    return _made_up_pitches()


def _scores(spark, rows):
    cases = ff.two_strike_cases(spark.createDataFrame(rows, SCHEMA)).checkpoint()
    scored = ff.forecast(cases, ff.season_models(cases)).checkpoint()
    return scored, {(r["game_pk"], r["at_bat_number"], r["pitch_number"]): r["score"] for r in scored.collect()}


def test_a_planted_habit_is_found_and_no_case_is_lost(spark, rows):
    scored, scores = _scores(spark, rows)
    assert set(scores) == {r[:3] for r in rows if r[3] > 2020}
    fastballs = [scores[r[:3]] for r in rows if r[3] == 2022 and r[10] == "FF"]
    others = [scores[r[:3]] for r in rows if r[3] == 2022 and r[10] != "FF"]
    assert abs(sum(fastballs) / len(fastballs) - 0.6) < 0.05 and abs(sum(others) / len(others) - 0.1) < 0.05
    for r in ff.season_losses(scored).collect():
        assert r["log_loss"] < 0.9 * r["constant_log_loss"]
        assert r["train_cases"] == sum(x[3] < r["game_year"] for x in rows)


def test_later_seasons_and_row_order_change_no_earlier_score(spark, rows):
    _, scores = _scores(spark, rows)
    flipped = [(*r[:13], "foul") if r[3] == 2022 else r for r in reversed(rows)]
    _, again = _scores(spark, flipped)
    assert all(scores[r[:3]] == again[r[:3]] for r in rows if r[3] == 2021)


def test_fouls_so_far_leave_out_the_pitch_itself(spark):
    rows = [(1, 1, n, 2020, 1, 1, 0, 2, "R", "R", "FF", 5, 90.0, "foul") for n in range(1, 7)]
    cases = ff.two_strike_cases(spark.createDataFrame(rows, SCHEMA)).orderBy("pitch_number").collect()
    assert [r["fouls"] for r in cases] == [0, 1, 2, 3, 3, 3]


def test_seasons_without_fouls_and_empty_tables(spark, rows):
    quiet = [(*r[:13], "ball") for r in rows[:300]] + [(r[0], r[1], r[2], 2021, *r[4:]) for r in rows[300:600]]
    _, scores = _scores(spark, quiet)
    assert scores and max(scores.values()) < 0.05
    assert _scores(spark, [])[1] == {}


def test_pitches_are_read_once(spark, rows):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    ff.two_strike_cases(spark.createDataFrame(rows, SCHEMA).mapInArrow(counted, SCHEMA)).collect()
    assert read.value == len(rows)
