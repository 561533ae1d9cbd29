"""Constants of the extended plate-appearance study, gathered in one frozen object.

Every operator takes its constants as parameters whose defaults come from here, so a
team can rerun the study with other date ranges, pitch-type blocks or out events
without touching operator code.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Spring-training date ranges left out of the study, both ends included.
EXCLUDED_DATES: tuple[tuple[str, str], ...] = (
    ("2015-03-28", "2015-04-04"),
    ("2016-03-28", "2016-04-02"),
    ("2017-03-28", "2017-04-01"),
    ("2021-03-01", "2021-03-31"),
    ("2022-03-28", "2022-04-06"),
    ("2023-03-28", "2023-03-29"),
)

# Pitch types that make a whole sequence unusable: unknown (empty) and non-pitch codes.
BLOCKED_TYPES: tuple[str, ...] = ("", "PO", "EP", "CS", "FA", "SC", "FO")

# Plate-appearance results that count as an out for the pitcher (label 1).
OUT_EVENTS: tuple[str, ...] = (
    "strikeout",
    "strikeout_double_play",
    "field_out",
    "other_out",
    "double_play",
    "triple_play",
    "grounded_into_double_play",
    "pickoff_1b",
    "pickoff_3b",
    "caught_stealing_2b",
    "caught_stealing_home",
)

# Text written for a missing pitch type inside a token, as the study prints it.
MISSING_TYPE = "NA"

# Titles of the four sections of the rate report, in report order.
CELL_TITLES: tuple[tuple[str, str], ...] = (
    ("TP", "True Positives"),
    ("TN", "True Negatives"),
    ("FP", "False Positives"),
    ("FN", "False Negatives"),
)

PITCH_KEY: tuple[str, ...] = ("game_pk", "at_bat_number", "pitch_number")
PA_KEY: tuple[str, ...] = ("game_pk", "at_bat_number")
# The study's plate-appearance key: the copied game header plus the at-bat number. Windows sort
# by it in this order, which pitches sorted by their own key nearly have already.
STUDY_PA_KEY: tuple[str, ...] = ("game_pk", "at_bat_number", "game_date", "away_team", "home_team")
# Feed columns the analyses read besides the pitch key; deduplication carries only these.
ANALYSIS_COLUMNS: tuple[str, ...] = (
    "game_date",
    "game_year",
    "away_team",
    "home_team",
    "pitcher",
    "batter",
    "balls",
    "strikes",
    "pitch_type",
    "description",
    "events",
    "p_throws",
    "stand",
)
# The subset the study's cohort and sequences read.
COHORT_COLUMNS: tuple[str, ...] = tuple(c for c in ANALYSIS_COLUMNS if c not in ("p_throws", "stand"))


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of one run of the study."""

    excluded_dates: tuple[tuple[str, str], ...] = EXCLUDED_DATES
    blocked_types: tuple[str, ...] = BLOCKED_TYPES
    out_events: tuple[str, ...] = OUT_EVENTS
    min_pitches: int = 1000
    seed: int = 333
    train_fraction: float = 0.8
    threshold: float = 0.5
    epochs: int = 16
    batch_size: int = 128
    validation_split: float = 0.1
    # Least number of tasks that train the recurrent classifier side by side; large tables take more.
    # spark.pitchweave.trainingShards fixes the number instead.
    training_shards: int = 4
    report_lo: int = 4
    report_hi: int = 14
    cumulative_lo: int = 4
    cumulative_hi: int = 18
    forbidden_positions: tuple[int, ...] = (1, 2)

    def date_ranges(self) -> list[tuple[_dt.date, _dt.date]]:
        return [(_dt.date.fromisoformat(a), _dt.date.fromisoformat(b)) for a, b in self.excluded_dates]


DEFAULT = StudyConfig()
