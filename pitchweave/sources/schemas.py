"""Declared schemas of the four input tables.

Reading with a declared schema keeps a job's plan stable when a file's footer drifts,
and lets Spark skip schema inference across thousands of files.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PITCH_LOG = _schema(
    ("game_pk", LongType()),
    ("game_date", DateType()),
    ("game_year", IntegerType()),
    ("game_type", StringType()),
    ("away_team", StringType()),
    ("home_team", StringType()),
    ("pitcher", LongType()),
    ("batter", LongType()),
    ("at_bat_number", IntegerType()),
    ("pitch_number", IntegerType()),
    ("inning", IntegerType()),
    ("inning_topbot", StringType()),
    ("outs_when_up", IntegerType()),
    ("balls", IntegerType()),
    ("strikes", IntegerType()),
    ("pitch_type", StringType()),
    ("release_speed", DoubleType()),
    ("plate_x", DoubleType()),
    ("plate_z", DoubleType()),
    ("zone", IntegerType()),
    ("stand", StringType()),
    ("p_throws", StringType()),
    ("description", StringType()),
    ("events", StringType()),
    ("des", StringType()),
    ("ingested_at", TimestampNTZType()),
)

GAMES = _schema(
    ("game_pk", LongType()),
    ("game_date", DateType()),
    ("game_year", IntegerType()),
    ("game_type", StringType()),
    ("home_team", StringType()),
    ("away_team", StringType()),
    ("status", StringType()),
    ("home_score", IntegerType()),
    ("away_score", IntegerType()),
    ("updated_at", TimestampNTZType()),
)

PLAYERS = _schema(
    ("player_id", LongType()),
    ("name_first", StringType()),
    ("name_last", StringType()),
    ("throws", StringType()),
    ("bats", StringType()),
    ("birth_date", DateType()),
    ("debut_year", IntegerType()),
    ("primary_position", StringType()),
)

PITCH_REVISIONS = _schema(
    ("revision_id", LongType()),
    ("game_pk", LongType()),
    ("at_bat_number", IntegerType()),
    ("pitch_number", IntegerType()),
    ("action", StringType()),
    ("field", StringType()),
    ("new_value", StringType()),
    ("revised_at", TimestampNTZType()),
)

SCHEMAS: dict[str, StructType] = {
    "pitch_log": PITCH_LOG,
    "games": GAMES,
    "players": PLAYERS,
    "pitch_revisions": PITCH_REVISIONS,
}
