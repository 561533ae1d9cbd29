"""Past states of pitches: spans, deletions and their return, and the table as of a moment."""

from __future__ import annotations

import datetime as dt

from pitchweave.operators.revisions import apply_revisions
from pitchweave.operators.versions import as_of, pitch_versions
from pitchweave.sources.schemas import PITCH_REVISIONS

T0 = dt.datetime(2022, 5, 1, 12, 0, 0)
HOUR = dt.timedelta(hours=1)

PITCHES = "game_pk bigint, at_bat_number int, pitch_number int, first_ingested_at timestamp_ntz, pitch_type string, description string, events string"
# Revisions made up for the test: (id, pitch, action, field, value, hours after T0).
LOG = [
    (1, 1, "update", "pitch_type", "SL", -5),  # before the pitch arrived: holds from its arrival on
    (2, 1, "update", "pitch_type", "CU", 1),
    (3, 1, "update", "pitch_type", "CU", 2),  # changes nothing
    (4, 1, "delete", "pitch_type", None, 3),
    (5, 1, "update", "events", None, 4),  # brings it back, with the loaded type
    (6, 2, "update", "pitch_type", "CH", 1),
    (7, 2, "update", "pitch_type", "FF", 1),  # same time: the greater id holds
    (8, 9, "update", "pitch_type", "SI", 1),  # no such pitch
    (8, 9, "update", "pitch_type", "SI", 1),
    (9, 3, "delete", "events", None, -1),  # gone before it arrived
]


def _tables(spark):
    pitches = spark.createDataFrame([(1, 1, n, T0, "FF", "ball", None) for n in (1, 2, 3, 4)], PITCHES)
    log = [(i, 1, 1, n, action, field, value, T0 + h * HOUR) for i, n, action, field, value, h in LOG]
    return pitches, spark.createDataFrame(log, PITCH_REVISIONS)


def test_spans_follow_the_corrections(spark):
    rows = pitch_versions(*_tables(spark)).orderBy("pitch_number", "valid_from").collect()
    assert [(r["pitch_number"], r["pitch_type"], r["valid_from"], r["valid_to"]) for r in rows] == [
        (1, "SL", T0, T0 + HOUR),
        (1, "CU", T0 + HOUR, T0 + 3 * HOUR),
        (1, "FF", T0 + 4 * HOUR, None),
        (2, "FF", T0, None),
        (4, "FF", T0, None),
    ]


def test_any_moment_equals_the_corrections_known_by_then(spark):
    pitches, log = _tables(spark)
    versions = pitch_versions(pitches, log).cache()
    for hours in (0, 1, 2.5, 3, 4, 99):
        moment = T0 + hours * HOUR
        known = log.where(log["revised_at"] <= moment)
        expected = apply_revisions(pitches, known).drop("first_ingested_at", "revisions")
        assert sorted(map(str, as_of(versions, moment).collect())) == sorted(map(str, expected.collect()))


def test_without_pitches_or_corrections(spark):
    pitches, log = _tables(spark)
    assert pitch_versions(pitches.limit(0), log).count() == 0
    assert pitch_versions(pitches, log.limit(0)).where("valid_to IS NULL").count() == 4


def test_pitches_without_corrections_stay_out_of_the_joins(spark, capsys):
    pitches, log = _tables(spark)
    pitch_versions(pitches, log).explain()
    plan = capsys.readouterr().out
    assert "getbit" in plan or "bit_get" in plan
