"""Inputs shared by the study's jobs: the deduplicated feed, the cohort and its sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchweave.config import ANALYSIS_COLUMNS, COHORT_COLUMNS, DEFAULT, StudyConfig
from pitchweave.operators.cohort import extended_cohort
from pitchweave.operators.joins import distinct_bound
from pitchweave.operators.pitches import distinct_pitches
from pitchweave.operators.sequences import build_sequences, drop_blocked_sequences, merge_by_pa
from pitchweave.sources.tables import read_table


def raw_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pitch_log")


def pitches(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] | None = ANALYSIS_COLUMNS, fail_on_conflict: bool = False
) -> DataFrame:
    """The feed with each pitch key once, partitioned by plate appearance.

    Carries the pitch key, arrival times and ``columns`` (the analysis columns unless
    another list, or None for every column, is given).
    """
    return distinct_pitches(raw_pitches(spark, data_dir), columns=columns, fail_on_conflict=fail_on_conflict)


def cohort(
    spark: SparkSession,
    data_dir: str,
    cfg: StudyConfig = DEFAULT,
    *,
    min_pitches: int | None = None,
    drop_numbers: Sequence[int] = (),
    fail_on_conflict: bool = False,
) -> DataFrame:
    """Pitches of extended PAs in the study cohort.

    Each pitch key counts once (its earliest arrival). With ``fail_on_conflict`` the job
    fails instead when two copies of a pitch disagree, the gate for writing the central
    sequences table.
    """
    raw = raw_pitches(spark, data_dir)
    bound = distinct_bound(raw, ["pitcher", "game_year"])
    clean = distinct_pitches(raw, columns=COHORT_COLUMNS, fail_on_conflict=fail_on_conflict)
    return extended_cohort(clean, cfg, min_pitches=min_pitches, workload_bound=bound, drop_numbers=drop_numbers)


def unfiltered_sequences(
    spark: SparkSession,
    data_dir: str,
    cfg: StudyConfig = DEFAULT,
    *,
    min_pitches: int | None = None,
    drop_numbers: Sequence[int] = (),
    fail_on_conflict: bool = False,
) -> DataFrame:
    """Sequences per (PA, batter) before blocked types are dropped."""
    return build_sequences(
        cohort(spark, data_dir, cfg, min_pitches=min_pitches, drop_numbers=drop_numbers, fail_on_conflict=fail_on_conflict)
    )


def sequences(
    spark: SparkSession,
    data_dir: str,
    cfg: StudyConfig = DEFAULT,
    *,
    min_pitches: int | None = None,
    drop_numbers: Sequence[int] = (),
    fail_on_conflict: bool = False,
) -> DataFrame:
    """The study's central table: one labelled token sequence per extended PA and batter."""
    seqs = unfiltered_sequences(
        spark, data_dir, cfg, min_pitches=min_pitches, drop_numbers=drop_numbers, fail_on_conflict=fail_on_conflict
    )
    return drop_blocked_sequences(seqs, cfg.blocked_types)


def merged(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT, *, min_pitches: int | None = None) -> DataFrame:
    """One merged sequence per pa_id, batters joined in ascending id order."""
    return merge_by_pa(sequences(spark, data_dir, cfg, min_pitches=min_pitches))
