"""Foul-battle alerts: one per PA, whatever the batches, repeats, late pitches and restarts."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchweave.plans.streams import live_foul_battle_alerts
from pitchweave.plans import common
from pitchweave.sources.schemas import PITCH_LOG
from pitchweave.streaming.alerts import alert_foul_battles, raised_alerts
from test_streaming import _write_parts

START = dt.datetime(2024, 5, 1, 19, 0)


def _pitch(pa: int, number: int, minute: float, description: str | None = "foul", strikes: int = 2) -> tuple:
    values = {
        "game_pk": 1, "game_date": START.date(), "game_year": 2024, "game_type": "R", "away_team": "A0", "home_team": "H0",
        "pitcher": 7, "batter": 100 + pa, "at_bat_number": pa, "pitch_number": number, "inning": 1, "inning_topbot": "Top",
        "outs_when_up": 0, "balls": 0, "strikes": strikes, "description": description, "stand": "R", "p_throws": "R",
        "ingested_at": START + dt.timedelta(minutes=minute),
    }
    return tuple(values.get(f.name) for f in PITCH_LOG.fields)


def _rows() -> list[tuple]:
    """A made-up feed in order of arrival."""
    rows = [
        *[_pitch(1, n, n) for n in range(1, 6)],  # third foul at pitch 3, then two more
        _pitch(2, 1, 1), _pitch(2, 2, 2), _pitch(2, 2, 3), _pitch(2, 2, 25), _pitch(2, 3, 31.5),  # repeats count for nothing
        _pitch(3, 1, 1), _pitch(3, 3, 2), _pitch(3, 2, 32),  # exactly 30 minutes: still open
        _pitch(4, 1, 1), _pitch(4, 2, 2), _pitch(4, 3, 40), _pitch(4, 4, 41), _pitch(4, 5, 42),  # closed before the third
        _pitch(5, 1, 1), _pitch(5, 2, 2, None), _pitch(5, 3, 3, "foul_tip"), _pitch(5, 4, 4, "foul", 1), _pitch(5, 5, 5), _pitch(5, 6, 6),
    ]
    return sorted(rows, key=lambda r: r[-1])


WANT = {(1, 3, 3.0), (2, 3, 31.5), (3, 2, 32.0), (5, 6, 6.0)}


def _alerts(df) -> list[tuple]:
    return sorted((r["at_bat_number"], r["pitch_number"], (r["alerted_at"] - START).total_seconds() / 60) for r in df.collect())


@pytest.mark.parametrize("parts", [1, 4])
def test_alerts_do_not_depend_on_batches_or_restarts(spark, tmp_path, parts):
    folder, table, checkpoint = (str(tmp_path / n) for n in ("in", "out", "state"))
    rows = _rows()
    _write_parts(spark, folder, rows[:12], parts)
    alert_foul_battles(spark, folder, table, checkpoint, max_files=1).awaitTermination()
    early = _alerts(raised_alerts(spark, table))
    assert (1, 3, 3.0) in early  # raised while the PA goes on
    _write_parts(spark, folder, rows[12:], parts, prefix="later")
    alert_foul_battles(spark, folder, table, checkpoint, max_files=1).awaitTermination()
    assert _alerts(raised_alerts(spark, table)) == sorted(WANT)


def test_whole_feed_equals_a_plain_walk_through_it(spark, data_root):
    folder = f"{data_root}/sf0.001"
    state, want = {}, []
    for r in sorted(common.raw_pitches(spark, folder).collect(), key=lambda r: (r["ingested_at"], r["pitch_number"])):
        pa = state.setdefault((r["game_pk"], r["at_bat_number"]), {"seen": set(), "last": r["ingested_at"], "fouls": 0, "open": True})
        if r["pitch_number"] in pa["seen"] or not pa["open"]:
            continue
        if r["ingested_at"] - pa["last"] > dt.timedelta(minutes=30):
            pa["open"] = False
            continue
        pa["seen"].add(r["pitch_number"])
        pa["last"] = r["ingested_at"]
        if r["strikes"] == 2 and r["description"] == "foul":
            pa["fouls"] += 1
            if pa["fouls"] == 3:
                want.append((r["game_pk"], r["at_bat_number"], r["ingested_at"], r["pitch_number"], r["pitcher"], r["batter"]))
    assert want and sorted(map(tuple, live_foul_battle_alerts(spark, folder).collect())) == sorted(want)
