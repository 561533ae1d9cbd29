"""A small hand-made pitch feed whose study results are worked out by hand.

Ten plate appearances, forty pitches, game 1 on 2022-04-07 between A0 and H0. A pitch
is written ``type:result`` with S a called strike, B a ball, F a foul and X the last
pitch; the count starts at 0-0 and S and F add a strike up to two. All of it is made up
for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from pitchweave.sources.schemas import PITCH_LOG

# (pa, pitches, event, overrides)
PAS = [
    (1, "FF:S SL:S FF:F CH:X", "strikeout", {}),
    (2, "SL:S SL:F CH:B SL:F FF:F CH:X", "single", {}),
    (3, "FF:S FF:S SL:X", "strikeout", {}),
    (4, "FF:S FF:S FF:F SL:X", "field_out", {"pitcher_from_3": 2}),
    (5, "FF:S PO:B FF:S FF:F SL:X", "field_out", {}),
    (6, "FF:S FF:S FF:F FF:X", "force_out", {}),
    (7, "FF:F SL:X", "field_out", {"first_number": 3, "start_strikes": 2}),
    (8, "FF:S FF:S FF:F SL:X", "strikeout", {"game": 2}),
    (9, "SL:S CH:S SL:F SL:X", "field_out", {}),
    (10, "SL:S CH:S SL:F SL:X", "strikeout", {}),
]

RESULT_DESCRIPTION = {"S": "called_strike", "B": "ball", "F": "foul"}


def pitch_rows(pas=PAS) -> list[tuple]:
    rows = []
    base = dt.datetime(2022, 4, 7, 19, 0, 0)
    for pa, text, event, extra in pas:
        game = extra.get("game", 1)
        date = dt.date(2022, 4, 7) if game == 1 else dt.date(2022, 4, 6)
        balls, strikes = 0, extra.get("start_strikes", 0)
        number = extra.get("first_number", 1)
        pitches = text.split()
        for i, item in enumerate(pitches):
            ptype, result = item.split(":")
            last = i == len(pitches) - 1
            pitcher = extra.get("pitcher_from_3", 1) if number >= 3 and "pitcher_from_3" in extra else 1
            desc = "hit_into_play" if last else RESULT_DESCRIPTION[result]
            if last and event.startswith("strikeout"):
                desc = "swinging_strike"
            rows.append(
                (
                    game, date, 2022, "R", "A0", "H0", pitcher, 500 + pa, pa, number, 1, "Top", 0,
                    balls, strikes, extra.get("types", {}).get(number, ptype), 90.0, 0.0, 2.5, 5, "R", "R",
                    extra.get("descriptions", {}).get(number, desc),
                    extra.get("events", {}).get(number, event if last else None), None,
                    base + dt.timedelta(minutes=pa, seconds=number),
                )
            )
            if result == "B":
                balls = min(balls + 1, 3)
            elif result in ("S", "F"):
                strikes = min(strikes + 1, 2)
            number += 1
    return rows


def write_feed(spark: SparkSession, folder: str, rows: list[tuple] | None = None) -> str:
    spark.createDataFrame(rows if rows is not None else pitch_rows(), PITCH_LOG).coalesce(1).write.parquet(
        f"{folder}/pitch_log.parquet"
    )
    return folder
