"""The token mix by outcome and position, kept right while corrections to pitches arrive.

Stored are the counts of the mix, the pitches of each pitcher-season and the governing
corrections of each pitch. A batch of corrections recounts only the plate appearances that
it can change: what they gave before is subtracted, what they give now is added. These are
the PAs of the corrected pitches and, if deleted or revived pitches take a pitcher-season
across the study's workload, all PAs of that pitcher-season.

All three kinds of rows go into one upsert log (``streaming.upserts``), so that a batch is
committed as a whole or not at all. Version 0 holds the counts of the loaded pitches; stream
batch n is version n + 1. Corrections are kept as the greatest by time and id, so one that
is seen twice, or late, counts once and where it belongs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchweave.config import COHORT_COLUMNS, DEFAULT, PA_KEY, PITCH_KEY, StudyConfig
from pitchweave.operators import cohort as cohort_ops
from pitchweave.operators.joins import join_small
from pitchweave.operators.revisions import REVISED_FIELDS, apply_summary, latest_revision
from pitchweave.operators.sequences import build_sequences, drop_blocked_sequences, explode_positions, merge_by_pa
from pitchweave.sources.schemas import PITCH_REVISIONS
from pitchweave.streaming.jobs import read_stream
from pitchweave.streaming.upserts import committed, read_current, write_batch

MIX = ("outcome", "position", "token")
SEASON = ("pitcher", "game_year")
STATE_KEY = ("kind", *PITCH_KEY, *SEASON, *MIX)
GOVERNING = ("_last", *(f"_rev_{f}" for f in REVISED_FIELDS))
_REVISION = "struct<revised_at:timestamp_ntz,revision_id:bigint,action:string,new_value:string>"
STATE = (
    "kind string, game_pk bigint, at_bat_number int, pitch_number int, pitcher bigint, game_year int, outcome int, "
    "position int, token string, count bigint, " + ", ".join(f"{c} {_REVISION}" for c in GOVERNING)
)


def _governing(revisions: DataFrame) -> DataFrame:
    """Per corrected pitch its latest revision and the latest of each field."""
    fields = [latest_revision(F.col("field") == f).alias(f"_rev_{f}") for f in REVISED_FIELDS]
    return revisions.groupBy(*PITCH_KEY).agg(latest_revision().alias("_last"), *fields)


def _studied(pitches: DataFrame, governing: DataFrame | None, cfg: StudyConfig) -> DataFrame:
    """Corrected pitches that count towards a pitcher's workload."""
    if governing is not None:
        summary = governing.withColumn("_deleted", F.col("_last.action") == "delete").withColumn("revisions", F.lit(1))
        pitches = apply_summary(pitches, summary.drop("_last")).drop("revisions")
    return cohort_ops.keep_single_pitcher(cohort_ops.exclude_date_ranges(pitches, cfg.excluded_dates))


def _mix(studied: DataFrame, seasons: DataFrame, bound: int, cfg: StudyConfig) -> DataFrame:
    """Counts of the mix, from the pitches of ``seasons``."""
    df = join_small(studied, seasons.select(*SEASON), SEASON, "left_semi", bound_rows=bound)
    seqs = drop_blocked_sequences(build_sequences(cohort_ops.extended_pas(df, cfg)), cfg.blocked_types)
    return explode_positions(merge_by_pa(seqs)).groupBy(*MIX).agg(F.count(F.lit(1)).alias("count"))


def _difference(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Signed changes of ``count`` per ``key``, without those that cancel out."""
    both = after.unionByName(before.withColumn("count", -F.col("count")))
    return both.groupBy(*key).agg(F.sum("count").alias("change")).where(F.col("change") != 0)


def _changed(stored: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Old and new counts of the keys that ``changes`` names; a key without a stored count had 0."""
    both = stored.select(*key, "count", F.lit(None).cast("long").alias("change")).unionByName(
        changes.withColumn("count", F.lit(0).cast("long"))
    )
    totals = both.groupBy(*key).agg(F.sum("count").alias("was"), F.sum("change").alias("change")).where("change IS NOT NULL")
    return totals.select(*key, "was", (F.col("was") + F.col("change")).alias("count"))


def _write(parts: dict[str, DataFrame], table_dir: str, version: int) -> None:
    rows = None
    for kind, part in parts.items():
        part = part.withColumn("kind", F.lit(kind))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    spark = rows.sparkSession
    empty = spark.createDataFrame([], STATE)
    write_batch(empty.unionByName(rows, allowMissingColumns=True), table_dir, version)


def _reaches(count: str | Column, cfg: StudyConfig) -> Column:
    return (F.col(count) if isinstance(count, str) else count) >= cfg.min_pitches


def start_mix(pitches: DataFrame, table_dir: str, cfg: StudyConfig = DEFAULT) -> None:
    """Store the counts of the loaded ``pitches``; does nothing if they are stored already."""
    if committed(pitches.sparkSession, table_dir, 0):
        return
    studied = _studied(pitches.select(*PITCH_KEY, *COHORT_COLUMNS), None, cfg)
    seasons = cohort_ops.pitcher_workload(studied).withColumnRenamed("pitch_count", "count").persist()
    mix = _mix(studied, seasons.where(_reaches("count", cfg)), seasons.count(), cfg)
    _write({"season": seasons, "mix": mix}, table_dir, 0)
    seasons.unpersist()


def correct_mix(revisions: DataFrame, pitches: DataFrame, table_dir: str, version: int, cfg: StudyConfig = DEFAULT) -> None:
    """Bring the stored counts up to date with a batch of ``revisions`` of the loaded ``pitches``."""
    spark = revisions.sparkSession
    if committed(spark, table_dir, version):
        return
    pitches = pitches.select(*PITCH_KEY, *COHORT_COLUMNS)
    held = []  # each is read several times below

    def hold(df: DataFrame) -> DataFrame:
        held.append(df.persist())
        return df

    state = read_current(spark, table_dir, STATE_KEY, STATE)
    counts = hold(state.where("kind <> 'pitch'").select("kind", *SEASON, *MIX, "count"))
    known = state.where("kind = 'pitch'").select(*PITCH_KEY, *GOVERNING)
    new = hold(_governing(revisions))
    n_new = new.count()
    merged = known.unionByName(new).groupBy(*PITCH_KEY).agg(*[F.max(c).alias(c) for c in GOVERNING])

    def studied(touched: DataFrame, bound: int) -> tuple[DataFrame, DataFrame]:
        """The pitches of the ``touched`` PAs before and after this batch."""
        some = lambda df: join_small(df, touched, PA_KEY, "left_semi", bound_rows=bound)
        rows = hold(some(pitches))
        return hold(_studied(rows, some(known), cfg)), hold(_studied(rows, some(merged), cfg))

    touched = new.select(*PA_KEY).distinct()
    before, after = studied(touched, n_new)
    workload = lambda df: cohort_ops.pitcher_workload(df).withColumnRenamed("pitch_count", "count")
    old = counts.where("kind = 'season'").select(*SEASON, "count")
    seasons = hold(_changed(old, _difference(workload(before), workload(after), SEASON), SEASON))
    crossing = seasons.where(_reaches("was", cfg) != _reaches("count", cfg)).select(*SEASON)
    n_crossing = crossing.count()
    if n_crossing:
        theirs = join_small(pitches, crossing, SEASON, "left_semi", bound_rows=n_crossing).select(*PA_KEY)
        touched = hold(theirs.union(touched).distinct())
        before, after = studied(touched, touched.count())

    now = old.join(seasons.select(*SEASON), list(SEASON), "left_anti").unionByName(seasons.select(*SEASON, "count"))
    bound = old.count() + n_new  # a pitcher-season that deletions had emptied can return
    enough = lambda df: df.where(_reaches("count", cfg))
    changes = _difference(_mix(before, enough(old), bound, cfg), _mix(after, enough(now), bound, cfg), MIX)
    mix = _changed(counts.where("kind = 'mix'"), changes, MIX).drop("was")
    corrected = merged.join(new.select(*PITCH_KEY), list(PITCH_KEY), "left_semi")
    _write({"pitch": corrected, "season": seasons.drop("was"), "mix": mix}, table_dir, version)
    for df in held:
        df.unpersist()


def follow_corrections(
    spark: SparkSession, pitches: DataFrame, folder: str, table_dir: str, checkpoint: str, *, cfg: StudyConfig = DEFAULT,
    file_glob: str = "*.parquet", max_files: int | None = None, until_done: bool = True,
) -> StreamingQuery:
    """Keep the mix of the loaded ``pitches`` current with the corrections that arrive in ``folder``.

    ``table_dir`` and ``checkpoint`` belong to one load: pitches loaded anew need new folders.
    """
    start_mix(pitches, table_dir, cfg)
    raw = read_stream(spark, folder, file_glob, PITCH_REVISIONS, max_files)
    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, n: correct_mix(batch, pitches, table_dir, n + 1, cfg)
    )
    return (writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="10 seconds")).start()


def current_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """``outcome``, ``position``, ``token``, ``count`` and the token's share of that outcome and position."""
    counts = read_current(spark, table_dir, STATE_KEY, STATE).where("kind = 'mix' AND count > 0").select(*MIX, "count")
    return counts.withColumn("rate", F.col("count") / F.sum("count").over(Window.partitionBy("outcome", "position")))
