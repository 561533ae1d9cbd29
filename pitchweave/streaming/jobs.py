"""Structured Streaming jobs over the arriving pitch feed and correction log.

Each job writes what a micro-batch brings through ``foreachBatch`` into an upsert log
(``streaming.upserts``). Jobs over pitches hold nothing in memory between batches: rows of
several batches are combined when they are read, and jobs that need a whole plate
appearance read its earlier pitches from a table of arrivals (``streaming.arrivals``). The
correction log, which is small, keeps one entry per revised pitch in Spark's state store.
No watermark is set, so late rows are never dropped: a row arriving weeks after its game
updates its key like any other. A restart resumes from the checkpoint; a replayed
micro-batch is recognised by its id and not applied again. The final result is independent
of arrival order and micro-batch grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchweave.config import COHORT_COLUMNS, DEFAULT, PA_KEY, PITCH_KEY, StudyConfig
from pitchweave.functions.columns import is_out
from pitchweave.operators import cohort as cohort_ops
from pitchweave.operators.pitches import distinct_pitches, first_failed_rule
from pitchweave.operators.revisions import REVISED_FIELDS, apply_summary, latest_revision
from pitchweave.operators.sequences import build_sequences, drop_blocked_sequences
from pitchweave.sources.schemas import PITCH_LOG, PITCH_REVISIONS
from pitchweave.streaming.arrivals import touched_pitches
from pitchweave.streaming.upserts import committed, read_current, write_batch

CLEAN_FIELDS = (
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
)

def read_stream(spark: SparkSession, folder: str, file_glob: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(frame: DataFrame, sink, checkpoint: str, until_done: bool) -> StreamingQuery:
    writer = frame.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="10 seconds")
    return writer.start()


def first_arrivals(pitches: DataFrame) -> DataFrame:
    """One row per pitch key of clean pitches, the earliest to arrive."""
    return distinct_pitches(pitches.withColumnRenamed("first_ingested_at", "ingested_at"))


def ingest_pitches(
    spark: SparkSession, folder: str, table_dir: str, checkpoint: str, *, file_glob: str = "*.parquet",
    max_files: int | None = None, until_done: bool = True,
) -> StreamingQuery:
    """Keep the clean pitch table current: per valid pitch key the earliest-arrived copy."""
    raw = read_stream(spark, folder, file_glob, PITCH_LOG, max_files)
    valid = raw.where(first_failed_rule().isNull())

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = distinct_pitches(batch, columns=CLEAN_FIELDS).select(*PITCH_KEY, *CLEAN_FIELDS, "first_ingested_at")
        write_batch(rows, table_dir, batch_id)

    return _run(valid, sink, checkpoint, until_done)


def current_pitches(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PITCH_LOG.fields if f.name in (*PITCH_KEY, *CLEAN_FIELDS))
    return read_current(spark, table_dir, PITCH_KEY, schema + ", first_ingested_at timestamp_ntz", merge=first_arrivals)


_LAST_PITCH = ("pitch_number", "balls", "strikes", "events", "pitcher", "game_date")


def last_pitches(pitches: DataFrame) -> DataFrame:
    """The highest-numbered pitch of each PA; repeated deliveries do not change a maximum."""
    last = pitches.groupBy(*PA_KEY).agg(F.max(F.struct(*_LAST_PITCH)).alias("_l"))
    return last.select(*PA_KEY, *[F.col(f"_l.{c}").alias(c) for c in _LAST_PITCH])


def ingest_pa_facts(
    spark: SparkSession, folder: str, table_dir: str, checkpoint: str, *, file_glob: str = "*.parquet",
    max_files: int | None = None, until_done: bool = True,
) -> StreamingQuery:
    """Per PA, the facts of its highest-numbered pitch."""
    raw = read_stream(spark, folder, file_glob, PITCH_LOG, max_files)
    return _run(raw, lambda df, bid: write_batch(last_pitches(df), table_dir, bid), checkpoint, until_done)


def extended_pa_counts(spark: SparkSession, table_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per pitcher and game date: PAs, extended PAs and extended PAs ending in an out."""
    schema = "game_pk bigint, at_bat_number int, pitch_number int, balls int, strikes int, events string, pitcher bigint, game_date date"
    facts = read_current(spark, table_dir, PA_KEY, schema, merge=last_pitches)
    ext = (F.col("pitch_number") - (F.col("balls") + F.col("strikes") + 1)) > 0
    out = is_out(F.col("events"), cfg.out_events) == 1
    return facts.groupBy("pitcher", "game_date").agg(
        F.count(F.lit(1)).alias("pas"), F.count_if(ext).alias("extended"), F.count_if(ext & out).alias("extended_outs")
    )


_SEQUENCE = "struct<pa_id:string,batter:bigint,pitcher:bigint,pitches:bigint,tokens:array<string>,outcome:int>"
PA_SEQUENCES = f"game_pk bigint, at_bat_number int, sequences array<{_SEQUENCE}>"


def _rebuild_sequences(batch: DataFrame, table_dir: str, batch_id: int, cfg: StudyConfig) -> None:
    """Write the sequences of each touched PA, one per batter, as one row; an empty one replaces what was stored."""
    if committed(batch.sparkSession, table_dir, batch_id):
        return
    pitches, touched = touched_pitches(batch, f"{table_dir}/pitches", batch_id, COHORT_COLUMNS)
    df = cohort_ops.exclude_date_ranges(pitches, cfg.excluded_dates)
    df = cohort_ops.keep_single_pitcher(df)
    df = cohort_ops.extended_pas(df, cfg)
    sequence = F.struct("pa_id", "batter", "pitcher", "pitches", "tokens", "outcome")
    seqs = drop_blocked_sequences(build_sequences(df), cfg.blocked_types)
    rows = seqs.groupBy(*PA_KEY).agg(F.collect_list(sequence).alias("sequences"))
    if touched is not None:
        none = F.array().cast(f"array<{_SEQUENCE}>")
        rows = touched.join(rows, list(PA_KEY), "left").withColumn("sequences", F.coalesce("sequences", none))
    write_batch(rows, table_dir, batch_id)


def ingest_pa_sequences(
    spark: SparkSession, folder: str, table_dir: str, checkpoint: str, *, cfg: StudyConfig = DEFAULT,
    file_glob: str = "*.parquet", max_files: int | None = None, until_done: bool = True,
) -> StreamingQuery:
    """Keep the sequences table current: each micro-batch rebuilds the PAs it touched.

    A PA that no longer qualifies is written without sequences. There is no workload rule,
    which needs whole seasons.
    """
    raw = read_stream(spark, folder, file_glob, PITCH_LOG, max_files)
    return _run(raw, lambda df, bid: _rebuild_sequences(df, table_dir, bid, cfg), checkpoint, until_done)


def current_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """The sequences of all PAs, one row per PA and batter."""
    return read_current(spark, table_dir, ("game_pk", "at_bat_number"), PA_SEQUENCES).selectExpr("inline(sequences)")


def ingest_revisions(
    spark: SparkSession, folder: str, table_dir: str, checkpoint: str, *, file_glob: str = "*.parquet",
    max_files: int | None = None, until_done: bool = True,
) -> StreamingQuery:
    """Per revised pitch: distinct revision ids, the latest revision and each field's governing one."""
    raw = read_stream(spark, folder, file_glob, PITCH_REVISIONS, max_files)
    agg = raw.groupBy(*PITCH_KEY).agg(
        F.collect_set("revision_id").alias("_ids"),
        latest_revision().alias("_last"),
        *[latest_revision(F.col("field") == f).alias(f"_rev_{f}") for f in REVISED_FIELDS],
    )
    rows = agg.select(
        *PITCH_KEY,
        F.size("_ids").cast("long").alias("revisions"),
        (F.col("_last.action") == "delete").alias("_deleted"),
        *[f"_rev_{f}" for f in REVISED_FIELDS],
    )
    return _run(rows, lambda df, bid: write_batch(df, table_dir, bid), checkpoint, until_done)


def revised_pitches(spark: SparkSession, clean: DataFrame, table_dir: str) -> DataFrame:
    """The clean pitch table with the streamed revision summaries applied."""
    rev = "struct<revised_at:timestamp_ntz,revision_id:bigint,action:string,new_value:string>"
    schema = "game_pk bigint, at_bat_number int, pitch_number int, revisions bigint, _deleted boolean, " + ", ".join(
        f"_rev_{f} {rev}" for f in REVISED_FIELDS
    )
    summary = read_current(spark, table_dir, PITCH_KEY, schema)
    return apply_summary(clean, summary, summary_bound=summary.count())
