"""Choosing and labelling the study's pitches.

Order matters and follows the study: dates are excluded, then PAs with more than one
pitcher, then pitcher-seasons below the workload; only then is each PA's extension
computed on the rows that remain.

All per-PA windows partition by keys that include ``(game_pk, at_bat_number)``, so
they run inside the partitioning that deduplication created. The workload is a small
aggregate by (pitcher, season) joined back behind a size bound, never a window over a
pitcher, whose rows may be a large share of the whole feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchweave.config import DEFAULT, OUT_EVENTS, STUDY_PA_KEY, StudyConfig
from pitchweave.functions.columns import extending_flag, in_any_range, is_out, pa_id
from pitchweave.operators.joins import join_small


def exclude_date_ranges(df: DataFrame, ranges: Sequence[tuple] = DEFAULT.excluded_dates, col: str = "game_date") -> DataFrame:
    """Drop rows whose date lies in any inclusive range; a NULL date is dropped too."""
    return df.where(F.col(col).isNotNull() & ~in_any_range(col, ranges))


def pa_window(pa_key: Sequence[str] = STUDY_PA_KEY) -> Window:
    return Window.partitionBy(*pa_key)


def keep_single_pitcher(df: DataFrame, pa_key: Sequence[str] = STUDY_PA_KEY) -> DataFrame:
    """Drop every row of PAs thrown by more than one pitcher."""
    w = pa_window(pa_key)
    one = (F.min("pitcher").over(w) == F.max("pitcher").over(w)) & (
        F.count("pitcher").over(w) == F.count(F.lit(1)).over(w)
    )
    return df.withColumn("_one_pitcher", one).where(F.col("_one_pitcher")).drop("_one_pitcher")


def pitcher_workload(df: DataFrame) -> DataFrame:
    """Rows per (pitcher, game_year): a partial-then-final aggregate, safe under skew."""
    return df.groupBy("pitcher", "game_year").agg(F.count(F.lit(1)).alias("pitch_count"))


def keep_min_workload(df: DataFrame, min_pitches: int, *, bound_rows: int) -> DataFrame:
    """Add ``pitch_count`` and keep rows whose pitcher-season reaches ``min_pitches``.

    ``bound_rows`` bounds the number of pitcher-seasons; within the broadcast limit the
    counts are broadcast, which keeps the PA partitioning of ``df`` for later steps.
    """
    counts = pitcher_workload(df)
    joined = join_small(df, counts, ["pitcher", "game_year"], bound_rows=bound_rows)
    return joined.where(F.col("pitch_count") >= F.lit(min_pitches))


def add_extension_and_outcome(
    df: DataFrame, out_events: Sequence[str] = OUT_EVENTS, pa_key: Sequence[str] = STUDY_PA_KEY
) -> DataFrame:
    """Copy the last pitch's facts to every row of its PA.

    ``extended_pa_length`` is the last pitch_number minus the pitches its count explains
    (balls + strikes + 1); ``outcome`` is 1 when the last pitch's event is an out.
    Events on earlier pitches never count.
    """
    w = pa_window(pa_key)
    last = F.max(F.struct("pitch_number", "balls", "strikes", "events")).over(w)
    return (
        df.withColumn("_last", last)
        .withColumn(
            "extended_pa_length",
            (F.col("_last.pitch_number") - (F.col("_last.balls") + F.col("_last.strikes") + F.lit(1))).cast("int"),
        )
        .withColumn("outcome", is_out(F.col("_last.events"), out_events))
        .drop("_last")
    )


def add_extending_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("extending_pitch", extending_flag())


def drop_pitch_numbers(df: DataFrame, numbers: Sequence[int] = (1, 2)) -> DataFrame:
    """Remove the given pitch numbers, such as each PA's opening pitches."""
    return df.where(~F.col("pitch_number").isin(list(numbers)))


def extended_pas(df: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Pitches of extended PAs with their PA's id, extension and outcome and their own extending flag."""
    df = add_extension_and_outcome(df, cfg.out_events).where(F.col("extended_pa_length") > 0)
    return add_extending_flag(df).withColumn("pa_id", pa_id())


def extended_cohort(
    pitches: DataFrame,
    cfg: StudyConfig = DEFAULT,
    *,
    min_pitches: int | None = None,
    workload_bound: int,
    drop_numbers: Sequence[int] = (),
) -> DataFrame:
    """Pitches of the cohort's extended PAs, labelled, from deduplicated pitches.

    Adds ``pa_id``, ``pitch_count``, ``extended_pa_length``, ``outcome`` and
    ``extending_pitch``. ``pitches`` should already be partitioned by PA.
    """
    mp = cfg.min_pitches if min_pitches is None else min_pitches
    df = exclude_date_ranges(pitches, cfg.excluded_dates)
    df = keep_single_pitcher(df)
    df = keep_min_workload(df, mp, bound_rows=workload_bound)
    if drop_numbers:
        df = drop_pitch_numbers(df, drop_numbers)
    return extended_pas(df, cfg)


def pa_facts(pitches: DataFrame, out_events: Sequence[str] = OUT_EVENTS) -> DataFrame:
    """One row per PA ``(game_pk, at_bat_number)`` with its last pitch's facts.

    Columns: the PA key, ``last_pitch``, ``extended_pa_length``, ``last_event``,
    ``outcome`` and the last pitch's ``pitcher``, ``batter``, ``p_throws``, ``stand``,
    ``game_year`` and ``game_date``; plus ``n_pitches`` and ``flagged_fouls``.
    A plain aggregation: partial aggregates are combined before the shuffle.
    """
    last = F.max(
        F.struct(
            "pitch_number",
            "balls",
            "strikes",
            "events",
            "pitcher",
            "batter",
            "p_throws",
            "stand",
            "game_year",
            "game_date",
        )
    )
    agg = pitches.groupBy("game_pk", "at_bat_number").agg(
        last.alias("_last"),
        F.count(F.lit(1)).alias("n_pitches"),
        F.sum(extending_flag()).cast("long").alias("flagged_fouls"),
    )
    return agg.select(
        "game_pk",
        "at_bat_number",
        F.col("_last.pitch_number").alias("last_pitch"),
        (F.col("_last.pitch_number") - (F.col("_last.balls") + F.col("_last.strikes") + F.lit(1)))
        .cast("int")
        .alias("extended_pa_length"),
        F.col("_last.events").alias("last_event"),
        is_out(F.col("_last.events"), out_events).alias("outcome"),
        F.col("_last.pitcher").alias("pitcher"),
        F.col("_last.batter").alias("batter"),
        F.col("_last.p_throws").alias("p_throws"),
        F.col("_last.stand").alias("stand"),
        F.col("_last.game_year").alias("game_year"),
        F.col("_last.game_date").alias("game_date"),
        "n_pitches",
        "flagged_fouls",
    )
