"""Jobs over the raw feed and its side tables: loading, validation, corrections, audits
and per-PA profiles.

Per-PA facts come from one aggregation by ``(game_pk, at_bat_number)`` over the
deduplicated feed; that aggregation runs in the partitioning deduplication created,
and per-pitcher or per-batter summaries then aggregate the much smaller PA table
with partial aggregation, so a pitcher who throws a large share of pitches is summed
on many tasks before one small final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchweave.config import ANALYSIS_COLUMNS, DEFAULT, PA_KEY, PITCH_KEY, STUDY_PA_KEY, StudyConfig
from pitchweave.functions.columns import extending_flag, in_any_range, is_out, safe_ratio
from pitchweave.operators import cohort as cohort_ops
from pitchweave.operators.joins import join_small
from pitchweave.operators.pitches import distinct_pitches, first_failed_rule, row_digest, split_valid
from pitchweave.operators.reports import count_and_rate
from pitchweave.operators.revisions import apply_revisions, revision_conflicts as conflicts_of
from pitchweave.operators.versions import pitch_versions as versions_of
from pitchweave.plans import common
from pitchweave.sources.tables import files_state, latest_version, read_table, table_of, write_version

CLEAN_PITCH_COLUMNS = (
    "game_pk",
    "at_bat_number",
    "pitch_number",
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
    "first_ingested_at",
)


def clean_pitches(raw: DataFrame) -> DataFrame:
    """Valid rows of the raw feed, one per pitch key, with ``first_ingested_at``."""
    valid, _ = split_valid(raw)
    return distinct_pitches(valid, columns=CLEAN_PITCH_COLUMNS).select(*CLEAN_PITCH_COLUMNS)


def _clean_table(spark: SparkSession, data_dir: str) -> str:
    """Name of the clean pitch table of this feed as it is now: more arrivals make it another one."""
    return f"{table_of('pitches', data_dir)}/{files_state(spark, data_dir, 'pitch_log')}"


def load_pitch_log(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Read the feed with its declared schema, quarantine invalid rows, collapse repeated
    deliveries and write the clean pitch table partitioned by season."""
    table = _clean_table(spark, data_dir)
    raw = common.raw_pitches(spark, data_dir)
    _, rejected = split_valid(raw)
    write_version(rejected.select(*PITCH_KEY, "ingested_at", "rule"), "pitch_quarantine")
    path = write_version(clean_pitches(raw), table, partition_by=("game_year",))
    return spark.read.parquet(path).select(*CLEAN_PITCH_COLUMNS)


def loaded_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean pitch table that ``load_pitch_log`` wrote for this feed; written first if there is none or more has arrived."""
    path = latest_version(spark, _clean_table(spark, data_dir))
    return spark.read.parquet(path).select(*CLEAN_PITCH_COLUMNS) if path else load_pitch_log(spark, data_dir)


def write_revised(revised: DataFrame, data_dir: str) -> DataFrame:
    """Commit ``revised`` as the next version of the revised pitch table; a reload of the feed leaves it alone."""
    write_version(revised, table_of("revised_pitches", data_dir), partition_by=("game_year",))
    return revised_pitches(revised.sparkSession, data_dir)


def revised_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest revised pitch table of this feed."""
    path = latest_version(spark, table_of("revised_pitches", data_dir))
    return spark.read.parquet(path).select(*PITCH_KEY, "pitch_type", "description", "events", "revisions")


def quarantine_pitch_rows(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Raw rows that fail validation, each with the first rule it fails; written to a quarantine table."""
    raw = common.raw_pitches(spark, data_dir)
    rejected = raw.withColumn("rule", first_failed_rule()).where(F.col("rule").isNotNull())
    path = write_version(rejected.select(*PITCH_KEY, "ingested_at", "rule"), "pitch_quarantine")
    return spark.read.parquet(path)


def apply_pitch_revisions(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Merge the correction log into the clean pitch table and write the revised pitch table.

    The clean table stays as it was loaded, so applying the same log again changes nothing.
    """
    revised = apply_revisions(loaded_pitches(spark, data_dir), read_table(spark, data_dir, "pitch_revisions"))
    return write_revised(revised, data_dir)


def pitch_versions(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Write every past state of the pitch table, so that a study can be run again as of any moment.

    ``operators.versions.as_of`` gives the pitches as they stood at one moment.
    """
    versions = versions_of(loaded_pitches(spark, data_dir), read_table(spark, data_dir, "pitch_revisions"))
    return spark.read.parquet(write_version(versions, table_of("pitch_versions", data_dir)))


def revision_conflicts(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Pitch fields revised more than once at the same latest time."""
    return conflicts_of(read_table(spark, data_dir, "pitch_revisions"))


def load_games(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Read and validate the schedule; invalid rows go to quarantine, valid ones to the games table."""
    games = read_table(spark, data_dir, "games")
    scores_ok = (F.col("home_score").isNull() & F.col("away_score").isNull()) | (
        (F.col("home_score") >= 0) & (F.col("away_score") >= 0)
    )
    ok = F.coalesce(
        (F.col("home_team") != F.col("away_team")) & (F.col("game_year") == F.year("game_date")) & scores_ok,
        F.lit(False),
    )
    tagged = games.withColumn("_ok", ok)
    write_version(tagged.where(~F.col("_ok")).drop("_ok"), "games_quarantine")
    path = write_version(tagged.where(F.col("_ok")).drop("_ok"), "games")
    return spark.read.parquet(path)


def load_players(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Read the player register and write it with ``full_name``; bad throwing hands are quarantined."""
    players = read_table(spark, data_dir, "players")
    ok = F.coalesce(F.col("throws").isin("L", "R"), F.lit(False))
    tagged = players.withColumn("_ok", ok)
    write_version(tagged.where(~F.col("_ok")).drop("_ok"), "players_quarantine")
    out = tagged.where(F.col("_ok")).select(
        "player_id",
        F.concat_ws(" ", "name_first", "name_last").alias("full_name"),
        "throws",
        "bats",
        "birth_date",
        "debut_year",
        "primary_position",
    )
    path = write_version(out, "players")
    return spark.read.parquet(path)


def duplicate_pitch_audit(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Pitch keys delivered more than once: copies, distinct arrivals and whether copies disagree."""
    raw = common.raw_pitches(spark, data_dir)
    digest = row_digest([c for c in raw.columns if c not in (*PITCH_KEY, "ingested_at")])
    return (
        raw.select(*PITCH_KEY, "ingested_at", digest.alias("_digest"))
        .groupBy(*PITCH_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("ingested_at").alias("distinct_arrivals"),
            (F.min("_digest") != F.max("_digest")).alias("conflicting"),
        )
        .where(F.col("copies") > 1)
        .select(*PITCH_KEY, "copies", "distinct_arrivals", "conflicting")
    )


def pa_gap_audit(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """PAs whose pitch numbers are not the unbroken run 1..n, with how many are missing."""
    p = common.pitches(spark, data_dir, columns=())
    g = p.groupBy(*PA_KEY).agg(
        F.count("pitch_number").alias("n_pitches"),
        F.max("pitch_number").alias("max_pitch"),
        F.min("pitch_number").alias("_min"),
        F.count_if(F.col("pitch_number") >= 1).alias("_in_range"),
    )
    return g.where((F.col("max_pitch") != F.col("n_pitches")) | (F.col("_min") != 1)).select(
        *PA_KEY,
        "n_pitches",
        "max_pitch",
        (F.greatest(F.col("max_pitch"), F.lit(0)) - F.col("_in_range")).cast("long").alias("missing"),
    )


def late_arrival_audit(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Pitches per season by whole days between the game and their first arrival."""
    p = common.pitches(spark, data_dir, columns=("game_date", "game_year"))
    days = F.datediff(F.to_date("first_ingested_at"), F.col("game_date")).cast("int")
    return p.groupBy("game_year", days.alias("days_late")).agg(F.count(F.lit(1)).alias("pitches"))


def _game_side(spark: SparkSession, data_dir: str) -> DataFrame:
    p = common.pitches(spark, data_dir, columns=())
    return p.groupBy("game_pk").agg(
        F.count(F.lit(1)).alias("pitches"), F.count_distinct("at_bat_number").alias("pas")
    )


def game_coverage(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every game in the schedule or the feed: whether scheduled, its status, pitches and PAs."""
    games = read_table(spark, data_dir, "games").select("game_pk", "status")
    joined = games.withColumn("_in", F.lit(True)).join(_game_side(spark, data_dir), "game_pk", "full")
    return joined.select(
        "game_pk",
        F.coalesce("_in", F.lit(False)).alias("in_schedule"),
        "status",
        F.coalesce("pitches", F.lit(0)).cast("long").alias("pitches"),
        F.coalesce("pas", F.lit(0)).cast("long").alias("pas"),
    )


def game_header_mismatch(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Games whose pitches copy a date or team that disagrees with the schedule.

    Pitches are first counted per game and copied header, an aggregate combined
    map-side, so even a game holding a large share of the feed reaches the join as a
    few rows; the schedule is broadcast behind its exact row count.
    """
    games = read_table(spark, data_dir, "games").select(
        "game_pk",
        F.col("game_date").alias("_g_date"),
        F.col("away_team").alias("_g_away"),
        F.col("home_team").alias("_g_home"),
    )
    headers = (
        common.pitches(spark, data_dir, columns=("game_date", "away_team", "home_team"))
        .groupBy("game_pk", "game_date", "away_team", "home_team")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    j = join_small(headers, games, "game_pk", bound_rows=games.count())
    differs = ~(
        F.col("game_date").eqNullSafe(F.col("_g_date"))
        & F.col("away_team").eqNullSafe(F.col("_g_away"))
        & F.col("home_team").eqNullSafe(F.col("_g_home"))
    )
    g = j.groupBy("game_pk").agg(
        F.sum("_n").cast("long").alias("pitches"), F.sum(F.when(differs, F.col("_n")).otherwise(0)).cast("long").alias("mismatched")
    )
    return g.where(F.col("mismatched") > 0)


def pitches_by_game_type(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Pitches, excluded pitches and extended PAs per season and scheduled game type.

    Both sides are counted per game first (aggregates combined map-side), so the
    schedule join sees one row per game and season, never one per pitch.
    """
    p = common.pitches(spark, data_dir)
    facts = cohort_ops.pa_facts(p, cfg.out_events)
    games = read_table(spark, data_dir, "games").select("game_pk", "game_type")
    in_range = F.coalesce(in_any_range("game_date", cfg.excluded_dates), F.lit(False))
    pitches = p.groupBy("game_pk", "game_year").agg(
        F.count(F.lit(1)).alias("pitches"), F.count_if(in_range).alias("excluded"), F.lit(0).cast("long").alias("extended_pas")
    )
    extended = facts.groupBy("game_pk", "game_year").agg(
        F.lit(0).cast("long").alias("pitches"),
        F.lit(0).cast("long").alias("excluded"),
        F.count_if(F.col("extended_pa_length") > 0).alias("extended_pas"),
    )
    # One sum over both counts: unscheduled games share the NULL game type, which no join would match.
    per_game = join_small(pitches.unionByName(extended), games, "game_pk", "left", bound_rows=games.count())
    counts = [F.sum(c).cast("long").alias(c) for c in ("pitches", "excluded", "extended_pas")]
    return per_game.groupBy("game_year", "game_type").agg(*counts).where(F.col("pitches") > 0)


def excluded_date_audit(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Pitches and games inside each excluded date range, zero when none: one row per range."""
    p = common.pitches(spark, data_dir, columns=("game_date",)).select("game_pk", "game_date")
    ranges = spark.createDataFrame(
        [(a, b) for a, b in cfg.date_ranges()], "range_start date, range_end date"
    )
    # Six fixed ranges: a broadcast range join keeps the pitch side where it is.
    hits = p.join(
        F.broadcast(ranges), (F.col("game_date") >= F.col("range_start")) & (F.col("game_date") <= F.col("range_end"))
    )
    counts = hits.groupBy("range_start").agg(
        F.count(F.lit(1)).alias("pitches"), F.count_distinct("game_pk").alias("games")
    )
    return ranges.join(counts, "range_start", "left").select(
        "range_start",
        "range_end",
        F.coalesce("pitches", F.lit(0)).cast("long").alias("pitches"),
        F.coalesce("games", F.lit(0)).cast("long").alias("games"),
    )


def pitch_type_shares(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Count and share of each pitch type; NULL types are left out, the empty type is kept."""
    return count_and_rate(common.pitches(spark, data_dir, columns=("pitch_type",)), "pitch_type")


def two_strike_foul_rate_by_pitch_type(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """For two-strike pitches of each type: how many, how many fouled off, and the rate."""
    p = common.pitches(spark, data_dir, columns=("strikes", "pitch_type", "description")).where(F.col("strikes") == 2)
    g = p.groupBy("pitch_type").agg(
        F.count(F.lit(1)).alias("pitches"), F.count_if(F.col("description") == "foul").alias("fouls")
    )
    return g.withColumn("foul_rate", F.col("fouls") / F.col("pitches"))


def pa_extension_length(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """For every PA, the pitches its final count fails to explain."""
    facts = cohort_ops.pa_facts(common.pitches(spark, data_dir), cfg.out_events)
    return facts.select(*PA_KEY, "last_pitch", "extended_pa_length")


def pa_outcome_labels(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every PA labelled 1 when its last pitch records an out for the pitcher."""
    facts = cohort_ops.pa_facts(common.pitches(spark, data_dir), cfg.out_events)
    return facts.select(*PA_KEY, "last_event", "outcome")


def extension_vs_flagged_fouls(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Arithmetic extension against counted two-strike fouls per PA, to find damaged PAs."""
    p = common.pitches(spark, data_dir)
    other = (F.col("strikes") == 2) & F.col("description").startswith("foul") & (F.col("description") != "foul")
    g = p.groupBy(*PA_KEY).agg(
        F.max(F.struct("pitch_number", "balls", "strikes")).alias("_last"),
        F.sum(extending_flag()).cast("long").alias("flagged_fouls"),
        F.count_if(F.coalesce(other, F.lit(False))).alias("two_strike_other"),
    )
    ext = (F.col("_last.pitch_number") - (F.col("_last.balls") + F.col("_last.strikes") + F.lit(1))).cast("int")
    return g.select(
        *PA_KEY,
        ext.alias("extended_pa_length"),
        "flagged_fouls",
        "two_strike_other",
        (ext == F.col("flagged_fouls")).alias("agree"),
    )


def out_rate_by_extension_length(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Out rate of PAs by how many pitches two-strike fouls added."""
    facts = cohort_ops.pa_facts(common.pitches(spark, data_dir), cfg.out_events)
    return facts.groupBy("extended_pa_length").agg(
        F.count(F.lit(1)).alias("pas"), F.avg("outcome").alias("out_rate")
    )


def handedness_extension_rates(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Extension share and out rate of PAs by pitcher hand and batter side (from the last pitch)."""
    facts = cohort_ops.pa_facts(common.pitches(spark, data_dir), cfg.out_events)
    g = facts.groupBy("p_throws", "stand").agg(
        F.count(F.lit(1)).alias("pas"),
        F.count_if(F.col("extended_pa_length") > 0).alias("extended"),
        F.avg("outcome").alias("out_rate"),
    )
    return g.select("p_throws", "stand", "pas", "extended", (F.col("extended") / F.col("pas")).alias("extended_share"), "out_rate")


def batter_extension_profile(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per batter: PAs, extended PAs, two-strike fouls and the out rate when extended, with the name."""
    facts = cohort_ops.pa_facts(common.pitches(spark, data_dir), cfg.out_events)
    ext = F.col("extended_pa_length") > 0
    g = facts.groupBy("batter").agg(
        F.count(F.lit(1)).alias("pas"),
        F.count_if(ext).alias("extended"),
        F.sum("flagged_fouls").cast("long").alias("flagged_fouls"),
        F.avg(F.when(ext, F.col("outcome"))).alias("extended_out_rate"),
    )
    players = read_table(spark, data_dir, "players").select(
        F.col("player_id").alias("batter"), F.concat_ws(" ", "name_first", "name_last").alias("name")
    )
    out = join_small(g, players, "batter", "left", bound_rows=players.count())
    return out.select("batter", "name", "pas", "extended", "flagged_fouls", "extended_out_rate")


def single_pitcher_results(pitches: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """``game_pk``, ``pitcher``, ``game_year``, ``extended`` and ``outcome`` of the cohort's PAs, without the workload rule."""
    p = cohort_ops.exclude_date_ranges(pitches, cfg.excluded_dates)
    p = cohort_ops.keep_single_pitcher(p)
    pa = p.groupBy(*STUDY_PA_KEY).agg(
        F.max(F.struct("pitch_number", "balls", "strikes", "events")).alias("_last"),
        F.max("pitcher").alias("pitcher"),
        F.max("game_year").alias("game_year"),
    )
    ext = (F.col("_last.pitch_number") - (F.col("_last.balls") + F.col("_last.strikes") + F.lit(1))) > 0
    out = is_out(F.col("_last.events"), cfg.out_events)
    return pa.select("game_pk", "pitcher", "game_year", ext.alias("extended"), out.alias("outcome"))


def extension_rate_by_pitcher_season(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per pitcher and season in the cohort (no workload rule): share of PAs extended and their out rate."""
    pa = single_pitcher_results(common.pitches(spark, data_dir), cfg)
    g = pa.groupBy("pitcher", "game_year").agg(
        F.count(F.lit(1)).alias("pas"),
        F.count_if("extended").alias("_extended"),
        F.avg(F.when(F.col("extended"), F.col("outcome"))).alias("extended_out_rate"),
    ).withColumnRenamed("_extended", "extended")
    return g.select(
        "pitcher", "game_year", "pas", "extended", safe_ratio("extended", "pas").alias("extended_share"), "extended_out_rate"
    )


def pitcher_repertoire(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Each pitcher's mix of pitch types per season after the correction log is applied."""
    clean = clean_pitches(common.raw_pitches(spark, data_dir))
    revised = apply_revisions(clean, read_table(spark, data_dir, "pitch_revisions"))
    counts = revised.groupBy("pitcher", "game_year", "pitch_type").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("pitcher", "game_year")
    return counts.withColumn("share", F.col("count") / F.sum("count").over(w))


def foul_streak_lengths(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """PAs and their out rate by the longest run of consecutive two-strike fouls in the PA.

    Each PA's flags are gathered in pitch order (a PA holds a few dozen pitches at most)
    and folded into its longest run; the PA grouping reuses the PA partitioning, and the
    per-length summary is a small aggregate.
    """
    p = common.pitches(spark, data_dir)
    pa = p.groupBy(*PA_KEY).agg(
        F.array_sort(F.collect_list(F.struct("pitch_number", extending_flag().alias("flag")))).alias("_flags"),
        F.max(F.struct("pitch_number", "balls", "strikes", "events")).alias("_last"),
    )
    run = F.aggregate(
        "_flags",
        F.struct(F.lit(0).alias("cur"), F.lit(0).alias("best")),
        lambda acc, x: F.struct(
            F.when(x["flag"] == 1, acc["cur"] + 1).otherwise(0).alias("cur"),
            F.greatest(acc["best"], F.when(x["flag"] == 1, acc["cur"] + 1).otherwise(0)).alias("best"),
        ),
    )["best"]
    ext = (F.col("_last.pitch_number") - (F.col("_last.balls") + F.col("_last.strikes") + 1)) > 0
    per_pa = pa.select(
        run.cast("int").alias("longest_streak"), ext.alias("_ext"), is_out(F.col("_last.events"), cfg.out_events).alias("_out")
    )
    return per_pa.groupBy("longest_streak").agg(
        F.count(F.lit(1)).alias("pas"), F.count_if("_ext").alias("extended"), F.avg("_out").alias("out_rate")
    )


def first_two_strike_foul_profile(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """PAs with a two-strike foul, by the balls and pitch type of the first such foul.

    For each group: PAs, PAs the fouls extended (extension > 0) and the out rate, to show
    which counts and pitches start a foul battle and how it tends to end.
    """
    p = common.pitches(spark, data_dir)
    flagged = extending_flag() == 1
    pa = p.groupBy(*PA_KEY).agg(
        F.min(F.when(flagged, F.struct("pitch_number", "balls", "pitch_type"))).alias("_first"),
        F.max(F.struct("pitch_number", "balls", "strikes", "events")).alias("_last"),
    )
    ext = (F.col("_last.pitch_number") - (F.col("_last.balls") + F.col("_last.strikes") + 1)) > 0
    fouled = pa.where(F.col("_first").isNotNull()).select(
        F.col("_first.balls").alias("balls"),
        F.col("_first.pitch_type").alias("pitch_type"),
        ext.alias("_ext"),
        is_out(F.col("_last.events"), cfg.out_events).alias("_out"),
    )
    return fouled.groupBy("balls", "pitch_type").agg(
        F.count(F.lit(1)).alias("pas"), F.count_if("_ext").alias("extended"), F.avg("_out").alias("out_rate")
    )


# Statcast zone codes 1 to 9 are the strike zone's grid; 11 to 14 lie outside it.
STRIKE_ZONE_CODES = tuple(range(1, 10))


def pitch_location_extension(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Where two-strike fouls are thrown, and how the PAs they occur in end.

    One row per ``zone`` of the fouled pitch (NULL when the feed has none): the fouls,
    the PAs with such a foul there, how many of those PAs the fouls extended, their
    out rate overall and among the extended ones, and the mean plate location of the
    fouls. The last pitch's facts reach every pitch through a window over the PA
    partitioning, and the (PA, zone) step groups inside it; only the per-zone summary,
    a few rows per zone, is shuffled.
    """
    p = common.pitches(spark, data_dir, columns=(*ANALYSIS_COLUMNS, "zone", "plate_x", "plate_z"))
    last = F.max(F.struct("pitch_number", "balls", "strikes", "events")).over(Window.partitionBy(*PA_KEY))
    fouls = p.withColumn("_last", last).where(extending_flag() == 1)
    ext = (F.col("_last.pitch_number") - (F.col("_last.balls") + F.col("_last.strikes") + 1)) > 0
    per_pa = fouls.groupBy(*PA_KEY, "zone").agg(
        F.count(F.lit(1)).alias("_fouls"),
        F.max(ext).alias("_ext"),
        F.max(is_out(F.col("_last.events"), cfg.out_events)).alias("_out"),
        F.sum("plate_x").alias("_sx"),
        F.count("plate_x").alias("_nx"),
        F.sum("plate_z").alias("_sz"),
        F.count("plate_z").alias("_nz"),
    )
    by_zone = per_pa.groupBy("zone").agg(
        F.sum("_fouls").alias("fouls"),
        F.count(F.lit(1)).alias("pas"),
        F.count_if("_ext").alias("extended_pas"),
        F.avg("_out").alias("out_rate"),
        F.avg(F.when(F.col("_ext"), F.col("_out"))).alias("extended_out_rate"),
        safe_ratio(F.sum("_sx"), F.sum("_nx")).alias("mean_plate_x"),
        safe_ratio(F.sum("_sz"), F.sum("_nz")).alias("mean_plate_z"),
    )
    return by_zone.select(
        "zone",
        F.coalesce(F.col("zone").isin(list(STRIKE_ZONE_CODES)), F.lit(False)).alias("in_strike_zone"),
        F.col("fouls").cast("long").alias("fouls"),
        "pas",
        "extended_pas",
        "out_rate",
        "extended_out_rate",
        "mean_plate_x",
        "mean_plate_z",
    )


def foul_battle_pitch_speed(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Whether pitch speed falls as a two-strike foul battle goes on, per pitcher and season.

    A foul battle is a PA with at least one two-strike foul; its battle pitches are the
    pitches thrown with two strikes, numbered 1, 2, ... in pitch order
    (``battle_pitch``). Per pitcher, season and battle pitch: the battles that reached
    it (``pas``), how many of those pitches were fouled, the mean ``release_speed`` and
    the mean change from the battle's first pitch (NULL speeds left out). Numbering and
    the first speed are windows within one PA over the PA partitioning; the summary is
    an aggregate combined map-side, so a pitcher with a large share of the feed is
    never gathered whole.
    """
    p = common.pitches(spark, data_dir, columns=(*ANALYSIS_COLUMNS, "release_speed"))
    two = p.where(F.col("strikes") == 2)
    pa = Window.partitionBy(*PA_KEY)
    ordered = pa.orderBy("pitch_number")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    battle = (
        two.withColumn("battle_pitch", F.row_number().over(ordered).cast("int"))
        .withColumn("_first_speed", F.first("release_speed").over(whole))
        .withColumn("_fouls", F.sum(extending_flag()).over(pa))
        .where(F.col("_fouls") > 0)
    )
    return battle.groupBy("pitcher", "game_year", "battle_pitch").agg(
        F.count(F.lit(1)).alias("pas"),
        F.sum(extending_flag()).cast("long").alias("fouls"),
        F.avg("release_speed").alias("mean_release_speed"),
        F.avg(F.col("release_speed") - F.col("_first_speed")).alias("mean_speed_change"),
    )


# Statcast event codes grouped for the batter's side of a PA's ending.
HIT_EVENTS: tuple[str, ...] = ("single", "double", "triple", "home_run")
WALK_EVENTS: tuple[str, ...] = ("walk", "intent_walk")
STRIKEOUT_EVENTS: tuple[str, ...] = ("strikeout", "strikeout_double_play")


def batter_foul_battle_outcomes(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """How each batter's PAs end after each number of two-strike fouls.

    One row per batter and ``two_strike_fouls`` (the PA's fouls with two strikes, 0
    included, never capped): PAs, hits, walks, strikeouts, other outs (the study's out
    events that are not strikeouts) and the out rate, so a team can see which batters
    win long foul battles. Read from the last pitch of each PA; the batter summary is an
    aggregate combined map-side.
    """
    facts = cohort_ops.pa_facts(common.pitches(spark, data_dir), cfg.out_events)
    ev = F.col("last_event")
    other_outs = [e for e in cfg.out_events if e not in STRIKEOUT_EVENTS]
    return facts.groupBy("batter", F.col("flagged_fouls").cast("int").alias("two_strike_fouls")).agg(
        F.count(F.lit(1)).alias("pas"),
        F.count_if(ev.isin(list(HIT_EVENTS))).alias("hits"),
        F.count_if(ev.isin(list(WALK_EVENTS))).alias("walks"),
        F.count_if(ev.isin(list(STRIKEOUT_EVENTS))).alias("strikeouts"),
        F.count_if(ev.isin(other_outs)).alias("other_outs"),
        F.avg("outcome").alias("out_rate"),
    )


def extension_by_pitcher_game_load(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT, step: int = 15) -> DataFrame:
    """Whether tired pitchers lose more foul battles: PAs by how much their pitcher had thrown in the game.

    ``pitches_before`` is the lower end of a bin of ``step`` pitches. A PA belongs to the
    pitcher of its last pitch; the pitches counted are those this pitcher threw in earlier
    PAs of the game. Windows run within one pitcher's PAs of one game.
    """
    p = common.pitches(spark, data_dir, columns=("pitcher", "balls", "strikes", "events"))
    last = F.max(F.struct("pitch_number", "balls", "strikes", "events"))
    thrown = p.groupBy(*PA_KEY, "pitcher").agg(F.count(F.lit(1)).alias("_n"), last.alias("_last"))
    # Pitchers' shares of a PA are compared where its pitches already are; one narrow row each is shuffled by game and pitcher.
    number = F.col("_last.pitch_number")
    thrown = thrown.select(
        *PA_KEY,
        "pitcher",
        "_n",
        number.eqNullSafe(F.max(number).over(Window.partitionBy(*PA_KEY))).alias("_ends_pa"),
        (number > F.col("_last.balls") + F.col("_last.strikes") + 1).alias("_extended"),
        is_out(F.col("_last.events"), cfg.out_events).alias("outcome"),
    ).where(F.col("pitcher").isNotNull())
    earlier = Window.partitionBy("game_pk", "pitcher").orderBy("at_bat_number").rowsBetween(Window.unboundedPreceding, -1)
    thrown = thrown.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    extended = F.col("_extended")
    return (
        thrown.where(F.col("_ends_pa") & F.col("game_pk").isNotNull() & F.col("at_bat_number").isNotNull())
        .groupBy((F.floor(F.col("_before") / step) * step).cast("int").alias("pitches_before"))
        .agg(
            F.count(F.lit(1)).alias("pas"),
            F.count_if(extended).alias("extended"),
            F.avg(extended.cast("int")).alias("extended_share"),
            F.avg("outcome").alias("out_rate"),
            F.avg(F.when(extended, F.col("outcome"))).alias("extended_out_rate"),
        )
    )
