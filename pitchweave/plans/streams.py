"""Streaming jobs run over the tables of a data folder until every row has arrived.

Each run gets fresh table and checkpoint folders under the shared storage root, so a
rerun starts clean without deleting the previous run's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchweave.config import DEFAULT, PITCH_KEY, StudyConfig
from pitchweave.plans.feed import loaded_pitches, write_revised
from pitchweave.sources.tables import fresh_folder, read_table, stream_source
from pitchweave.streaming import alerts, jobs, token_mix


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_folder(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def stream_pitch_log(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Ingest the feed as a stream, one pitch key once, and return the clean table it built."""
    table, checkpoint = _folders(spark, "stream-pitches")
    folder, files = stream_source(spark, data_dir, "pitch_log")
    jobs.ingest_pitches(spark, folder, table, checkpoint, file_glob=files).awaitTermination()
    return jobs.current_pitches(spark, table).select(
        *PITCH_KEY, "pitcher", "batter", "balls", "strikes", "pitch_type", "description", "events", "first_ingested_at"
    )


def stream_extended_pa_counts(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Stream PA facts as pitches arrive and report extended PAs and outs per pitcher and date."""
    table, checkpoint = _folders(spark, "stream-pa-facts")
    folder, files = stream_source(spark, data_dir, "pitch_log")
    jobs.ingest_pa_facts(spark, folder, table, checkpoint, file_glob=files).awaitTermination()
    return jobs.extended_pa_counts(spark, table, cfg)


def stream_pa_sequences(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Keep the sequences table current from the arriving feed and return its final state."""
    table, checkpoint = _folders(spark, "stream-sequences")
    folder, files = stream_source(spark, data_dir, "pitch_log")
    jobs.ingest_pa_sequences(spark, folder, table, checkpoint, cfg=cfg, file_glob=files).awaitTermination()
    return jobs.current_sequences(spark, table)


def stream_pitch_revisions(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Apply the correction log as a stream to the clean pitch table and commit the revised table."""
    table, checkpoint = _folders(spark, "stream-revisions")
    folder, files = stream_source(spark, data_dir, "pitch_revisions")
    jobs.ingest_revisions(spark, folder, table, checkpoint, file_glob=files).awaitTermination()
    return write_revised(jobs.revised_pitches(spark, loaded_pitches(spark, data_dir), table), data_dir)


def live_foul_battle_alerts(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT, *, min_fouls: int = 3) -> DataFrame:
    """Watch the feed as it arrives and raise one alert for each PA that reaches ``min_fouls`` two-strike fouls."""
    table, checkpoint = _folders(spark, "foul-battle-alerts")
    folder, files = stream_source(spark, data_dir, "pitch_log")
    alerts.alert_foul_battles(spark, folder, table, checkpoint, min_fouls=min_fouls, file_glob=files).awaitTermination()
    return alerts.raised_alerts(spark, table)


def corrected_token_mix(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT, *, periods: int = 2) -> DataFrame:
    """The study's token mix by outcome and position, kept right while corrections arrive.

    The correction log arrives in ``periods`` parts, oldest corrections first, and the stream
    resumes from its checkpoint for each of them. The result equals the mix of the corrected pitches.
    """
    table, checkpoint = _folders(spark, "token-mix")
    arrivals = fresh_folder(spark, "corrections")
    log = read_table(spark, data_dir, "pitch_revisions")
    made = F.unix_micros(F.col("revised_at").cast("timestamp"))
    shares = [k / periods for k in range(1, periods)]
    ends = log.agg(F.percentile_approx(made, F.array(*map(F.lit, shares)))).first()[0] if shares else []
    pitches = loaded_pitches(spark, data_dir)
    part = F.lit(0)
    for end in ends or []:
        part = part + F.when(made > end, 1).otherwise(0)
    for k in range(len(ends or []) + 1):
        log.where(part == k).write.mode("append").parquet(arrivals)
        token_mix.follow_corrections(spark, pitches, arrivals, table, checkpoint, cfg=cfg).awaitTermination()
    return token_mix.current_mix(spark, table)
