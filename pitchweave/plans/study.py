"""The study's sequence jobs: from the pitch feed to labelled, position-tagged sequences.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; it reads the
feed's tables from ``data_dir`` and derives everything else with Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchweave.config import DEFAULT, StudyConfig
from pitchweave.operators import cohort as cohort_ops
from pitchweave.operators.reports import count_and_rate
from pitchweave.operators.sequences import (
    SEQUENCE_COLUMNS,
    blocked_types_in,
    early_extending,
    explode_positions,
    has_blocked,
    ngram_outcomes,
    transitions,
)
from pitchweave.plans import common
from pitchweave.sources.tables import write_version


def extended_pa_sequences(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Build and write the central sequences table, then return it as written.

    One labelled token sequence per extended plate appearance and batter. The table
    is written partitioned by season under the shared storage root; the job fails if
    two copies of one pitch disagree.
    """
    seqs = common.sequences(spark, data_dir, cfg, fail_on_conflict=True)
    path = write_version(seqs.select(*SEQUENCE_COLUMNS, "game_year"), "sequences", partition_by=("game_year",))
    return spark.read.parquet(path).select(*SEQUENCE_COLUMNS)


def token_mix_by_outcome(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """What is thrown at each position of extended PAs, for outs and for non-outs.

    count is the number of PAs with that outcome and token at that position; rate
    divides by the PAs of that outcome long enough to reach the position. The window
    runs over the aggregated (outcome, position, token) rows only.
    """
    pos = explode_positions(common.merged(spark, data_dir, cfg))
    return count_and_rate(pos, "token", ("outcome", "position")).select("outcome", "position", "token", "count", "rate")


def position_tokens(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """One row per pitch of each merged sequence: 1-based position, token and feature."""
    return explode_positions(common.merged(spark, data_dir, cfg))


def single_pitcher_pas(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every PA after the date exclusion, flagged kept when one pitcher threw it all."""
    columns = ("game_date", "away_team", "home_team", "pitcher")
    df = cohort_ops.exclude_date_ranges(common.pitches(spark, data_dir, columns=columns), cfg.excluded_dates)
    g = df.groupBy("game_pk", "game_date", "away_team", "home_team", "at_bat_number").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.count_distinct("pitcher").alias("pitchers"),
    )
    return g.withColumn("kept", F.col("pitchers") == 1)


def read_pitches_excluding_dates(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The study's source read: pitches outside the excluded spring date ranges."""
    df = cohort_ops.exclude_date_ranges(common.pitches(spark, data_dir, columns=("game_date", "pitcher")), cfg.excluded_dates)
    return df.select("game_pk", "at_bat_number", "pitch_number", "game_date", "pitcher")


def pitcher_season_workload(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Pitches per pitcher and season in the cohort and whether the minimum is reached."""
    columns = ("game_date", "game_year", "away_team", "home_team", "pitcher")
    df = cohort_ops.exclude_date_ranges(common.pitches(spark, data_dir, columns=columns), cfg.excluded_dates)
    df = cohort_ops.keep_single_pitcher(df)
    return cohort_ops.pitcher_workload(df).withColumn("qualified", F.col("pitch_count") >= F.lit(cfg.min_pitches))


def extended_pitch_table(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every pitch of the cohort's extended PAs with keys, workload, extension and labels."""
    df = common.cohort(spark, data_dir, cfg)
    return df.select(
        F.concat_ws("_", "pa_id", F.col("pitch_number").cast("string")).alias("pitch_id"),
        "pa_id",
        "pitcher",
        "batter",
        "pitch_number",
        "pitch_type",
        "pitch_count",
        "extended_pa_length",
        "outcome",
        "extending_pitch",
    )


def blocked_sequences(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Sequences dropped for an unknown or non-pitch type, with the offending types."""
    seqs = common.unfiltered_sequences(spark, data_dir, cfg)
    return seqs.where(has_blocked("tokens", cfg.blocked_types)).select(
        "pa_id", "batter", blocked_types_in("tokens", cfg.blocked_types).alias("blocked_types")
    )


def batter_change_sequences(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Extended PAs split across two or more batters, merged to one sequence per PA."""
    m = common.merged(spark, data_dir, cfg)
    return m.where(F.size("batters") > 1).select("pa_id", "batters", "tokens", "pitches")


def drop_opening_pitches(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Sequences built without each PA's first two pitches, the study's optional variant."""
    return common.sequences(spark, data_dir, cfg, drop_numbers=(1, 2)).select(*SEQUENCE_COLUMNS)


def filter_pitchers(
    spark: SparkSession, data_dir: str, pitcher_ids: list[int] | None = None, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """Sequences (no workload rule) of chosen pitchers, for spot checks.

    Without ``pitcher_ids`` the three pitchers with the most distinct pitch keys are
    chosen, ties to the lower id; the choice is a top-3 over a per-pitcher aggregate.
    """
    seqs = common.sequences(spark, data_dir, cfg, min_pitches=0).select(*SEQUENCE_COLUMNS)
    if pitcher_ids is not None:
        return seqs.where(F.col("pitcher").isin(list(pitcher_ids)))
    per_pitcher = (
        common.pitches(spark, data_dir, columns=("pitcher",))
        .groupBy("pitcher")
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.desc("_n"), F.asc("pitcher"))
        .limit(3)
        .select("pitcher")
    )
    return seqs.join(F.broadcast(per_pitcher), "pitcher", "left_semi").select(*SEQUENCE_COLUMNS)


def token_transitions(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """What follows what: counts of each token followed by each next token, by outcome."""
    return transitions(common.merged(spark, data_dir, cfg))


def pitch_trigram_outcomes(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Three-pitch patterns of extended PAs: PAs holding each, occurrences and out rate."""
    return ngram_outcomes(common.merged(spark, data_dir, cfg), 3)


def drop_early_extending_tokens(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Merged sequences removed because an extending token sits at position 1 or 2."""
    m = common.merged(spark, data_dir, cfg)
    first = early_extending("tokens", cfg.forbidden_positions)
    return (
        m.withColumn("first_position", first)
        .where(F.col("first_position").isNotNull())
        .select("pa_id", "first_position", F.element_at("tokens", F.col("first_position")).alias("token"))
    )


def pitcher_sequence_diversity(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per pitcher: sequences, distinct whole token lists (order matters) and the longest.

    The distinct count is planned as a two-level aggregation (pitcher and sequence first),
    so a pitcher with a large share of sequences is still reduced on many tasks.
    """
    seqs = common.sequences(spark, data_dir, cfg, min_pitches=0)
    return seqs.groupBy("pitcher").agg(
        F.count(F.lit(1)).alias("sequences"),
        F.count_distinct("tokens").alias("distinct_sequences"),
        F.max("pitches").alias("longest"),
    )


def approx_sequence_diversity(
    spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT, sketch_bits: int = 14
) -> DataFrame:
    """Estimated distinct sequences per pitcher and season from fixed-size sketches.

    A HyperLogLog sketch of ``2**sketch_bits`` registers holds small groups exactly and
    estimates large ones to well under 5%, whatever their size; the estimate is capped by
    the exact row count.
    """
    seqs = common.sequences(spark, data_dir, cfg, min_pitches=0)
    g = seqs.groupBy("pitcher", "game_year").agg(
        F.count(F.lit(1)).alias("sequences"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.array_join("tokens", " "), sketch_bits)).alias("_approx"),
    )
    return g.select("pitcher", "game_year", "sequences", F.least("sequences", "_approx").cast("long").alias("approx_distinct"))


def approx_pa_length_quantiles(
    spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT, accuracy: int = 1000
) -> DataFrame:
    """Approximate median and 90th percentile of PA length per pitcher and season.

    A PA's length is its highest pitch number and its pitcher the last pitch's. The
    quantile sketch bounds the rank error by ``1 / accuracy`` of the group's PAs.
    """
    facts = cohort_ops.pa_facts(common.pitches(spark, data_dir), cfg.out_events)
    g = facts.groupBy("pitcher", "game_year").agg(
        F.count(F.lit(1)).alias("pas"),
        F.percentile_approx("last_pitch", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select(
        "pitcher", "game_year", "pas", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def top_sequences_by_pitcher(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT, k: int = 5) -> DataFrame:
    """Each pitcher's ``k`` most frequent whole sequences, ties by the joined text.

    The rank filter lets Spark keep only the top ``k`` per pitcher in each task before the
    shuffle, so a pitcher with many distinct sequences never sorts them in one task.
    """
    seqs = common.sequences(spark, data_dir, cfg)
    counts = seqs.groupBy("pitcher", F.array_join("tokens", " ").alias("sequence")).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("pitcher").orderBy(F.desc("count"), F.asc("sequence"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("pitcher", "rank", "sequence", "count")
