"""Collapsing repeated deliveries: earliest copy wins, hot keys, conflicts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import AnalysisException

from pitchweave.operators.pitches import distinct_pitches, row_digest

SCHEMA = "game_pk bigint, at_bat_number int, pitch_number int, pitch_type string, events string, ingested_at timestamp_ntz"


def _ts(minute: int) -> dt.datetime:
    return dt.datetime(2021, 5, 1, 20, minute)


def _feed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_hot_key_keeps_the_earliest_copy(spark):
    # Made-up feed: one pitch re-delivered 3000 times, the first arrival in the middle.
    hot = [(1, 1, 1, "FF", None, _ts(30 + i % 20)) for i in range(3000)]
    hot.append((1, 1, 1, "FF", None, _ts(5)))
    other = [(1, 1, 2, "SL", "field_out", _ts(9)), (1, 1, 2, "SL", "field_out", _ts(7)), (2, 3, 1, None, None, _ts(1))]
    df = _feed(spark, hot + other).repartition(8)
    got = {
        (r.game_pk, r.at_bat_number, r.pitch_number): (r.pitch_type, r.events, r.first_ingested_at)
        for r in distinct_pitches(df).collect()
    }
    assert got == {
        (1, 1, 1): ("FF", None, _ts(5)),
        (1, 1, 2): ("SL", "field_out", _ts(7)),
        (2, 3, 1): (None, None, _ts(1)),
    }


def test_conflicting_copies_keep_the_earliest_version(spark):
    rows = [(1, 1, 1, "FF", None, _ts(3)), (1, 1, 1, "SL", None, _ts(1)), (1, 1, 1, "FF", None, _ts(2))]
    got = distinct_pitches(_feed(spark, rows)).collect()
    assert [(r.pitch_type, r.first_ingested_at) for r in got] == [("SL", _ts(1))]


def test_conflict_gate_compares_every_column(spark):
    rows = [(1, 1, 1, "FF", None, _ts(1)), (1, 1, 1, "FF", "single", _ts(2))]
    df = _feed(spark, rows)
    # Carrying only pitch_type would hide the disagreement in events; the gate still sees it.
    with pytest.raises((PySparkException, AnalysisException)):
        distinct_pitches(df, columns=["pitch_type"], fail_on_conflict=True).collect()
    same = [(1, 1, 1, "FF", None, _ts(2)), (1, 1, 1, "FF", None, _ts(1))]
    kept = distinct_pitches(_feed(spark, same), columns=["pitch_type"], fail_on_conflict=True).collect()
    assert [(r.pitch_type, r.first_ingested_at) for r in kept] == [("FF", _ts(1))]
    assert "events" not in kept[0].asDict()


def test_digest_is_short_and_tells_null_from_empty_text(spark):
    rows = [(1, 1, 1, None, None, _ts(1)), (1, 1, 1, "", None, _ts(1)), (1, 1, 1, None, "", _ts(1)), (2, 2, 2, None, None, _ts(2))]
    got = [bytes(r[0]) for r in _feed(spark, rows).select(row_digest(["pitch_type", "events"])).collect()]
    assert all(len(d) == 16 for d in got) and got[0] == got[3] and len(set(got)) == 3
