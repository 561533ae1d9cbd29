"""The correction log: latest change wins, deletes remove pitches, twice equals once."""

from __future__ import annotations

import datetime as dt

from hand_fixture import pitch_rows, write_feed
from pitchweave.config import PITCH_KEY
from pitchweave.operators import revisions
from pitchweave.operators.revisions import apply_revisions, revision_conflicts
from pitchweave.plans import feed
from pitchweave.sources.schemas import PITCH_LOG, PITCH_REVISIONS

T0 = dt.datetime(2022, 5, 1, 12, 0, 0)


def _pitches(spark):
    rows = [(1, 1, n, "FF", "ball", None) for n in (1, 2, 3)]
    return spark.createDataFrame(
        rows, "game_pk bigint, at_bat_number int, pitch_number int, pitch_type string, description string, events string"
    )


def _log(spark):
    # Revision rows made up for the test.
    rows = [
        (1, 1, 1, 1, "update", "pitch_type", "SL", T0),
        (2, 1, 1, 1, "update", "pitch_type", "CH", T0 + dt.timedelta(hours=1)),
        (3, 1, 1, 1, "update", "pitch_type", "CU", T0 + dt.timedelta(hours=1)),  # tie: greater id wins
        (4, 1, 1, 2, "update", "events", None, T0),
        (5, 1, 1, 3, "update", "description", "foul", T0),
        (6, 1, 1, 3, "delete", "description", None, T0 + dt.timedelta(days=1)),
        (7, 9, 9, 9, "update", "pitch_type", "SI", T0),  # names a pitch that does not exist
        (7, 9, 9, 9, "update", "pitch_type", "SI", T0),  # the same revision seen again
    ]
    return spark.createDataFrame(rows, PITCH_REVISIONS)


def test_latest_revision_wins_and_deletes_remove(spark):
    out = {r["pitch_number"]: r for r in apply_revisions(_pitches(spark), _log(spark)).collect()}
    assert set(out) == {1, 2}
    assert out[1]["pitch_type"] == "CU" and out[1]["revisions"] == 3
    assert out[2]["events"] is None and out[2]["pitch_type"] == "FF" and out[2]["revisions"] == 1


def test_applying_the_same_log_twice_changes_nothing(spark):
    once = apply_revisions(_pitches(spark), _log(spark))
    twice = apply_revisions(once, _log(spark))
    assert sorted(once.collect()) == sorted(twice.select(*once.columns).collect())


def test_a_large_log_shuffles_only_pitches_that_may_be_revised(spark, monkeypatch):
    others = spark.range(10, 5010).selectExpr("id AS game_pk", "1 AS at_bat_number", "1 AS pitch_number", "'FF' AS pitch_type", "'ball' AS description", "CAST(NULL AS string) AS events")
    pitches = _pitches(spark).unionByName(others)
    touched, untouched = revisions.split_by_match(pitches, _log(spark), PITCH_KEY)
    assert {r["pitch_number"] for r in touched.where("game_pk = 1").collect()} == {1, 2, 3}
    assert touched.count() < 50 and touched.count() + untouched.count() == 5003
    want = sorted(map(str, revisions.apply_revisions(pitches, _log(spark)).collect()))
    monkeypatch.setattr(revisions, "BROADCAST_ROW_LIMIT", 0)
    assert sorted(map(str, revisions.apply_revisions(pitches, _log(spark)).collect())) == want


def test_ties_at_the_latest_time_are_reported(spark):
    rows = revision_conflicts(_log(spark)).orderBy("pitch_number").collect()
    got = [(r["pitch_number"], r["field"], r["tied"], r["values"]) for r in rows]
    assert got == [(1, "pitch_type", 2, 2), (9, "pitch_type", 2, 1)]


def test_pitches_that_arrive_after_a_load_are_revised_too(spark, tmp_path):
    rows = pitch_rows()
    folder = write_feed(spark, str(tmp_path), rows[:-1])
    spark.createDataFrame([], PITCH_REVISIONS).write.parquet(f"{folder}/pitch_revisions.parquet")
    assert feed.apply_pitch_revisions(spark, folder).count() == len(rows) - 1
    spark.createDataFrame(rows[-1:], PITCH_LOG).write.mode("append").parquet(f"{folder}/pitch_log.parquet")
    assert feed.apply_pitch_revisions(spark, folder).count() == len(rows)
