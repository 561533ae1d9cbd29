"""Pitches whose copied game header disagrees with the schedule."""

from __future__ import annotations

import datetime as dt

from hand_fixture import pitch_rows, write_feed
from pitchweave.plans import feed
from pitchweave.sources.schemas import GAMES


def test_mismatched_headers_are_counted_per_game(spark, tmp_path):
    rows = pitch_rows()
    # Made up: three game-1 pitches carry a wrong date, one a NULL home team, and one
    # copy of a wrong-dated pitch arrives again later; game 2 is not on the schedule.
    wrong = {0: {1: dt.date(2022, 4, 8)}, 1: {1: dt.date(2022, 4, 8)}, 2: {1: dt.date(2022, 4, 8)}, 3: {5: None}}
    fixed = []
    for i, r in enumerate(rows):
        r = list(r)
        for col, value in wrong.get(i, {}).items():
            r[col] = value
        fixed.append(tuple(r))
    again = list(fixed[0])
    again[25] = again[25] + dt.timedelta(hours=3)
    folder = write_feed(spark, str(tmp_path), fixed + [tuple(again)])
    spark.createDataFrame(
        [(1, dt.date(2022, 4, 7), 2022, "R", "H0", "A0", "final", 3, 2, dt.datetime(2022, 4, 8, 1, 0))], GAMES
    ).write.parquet(f"{folder}/games.parquet")
    got = [(r.game_pk, r.pitches, r.mismatched) for r in feed.game_header_mismatch(spark, folder).collect()]
    game_one = sum(1 for r in rows if r[0] == 1)
    assert got == [(1, game_one, 4)]
