"""Alerts while a game is on: one for each plate appearance that turns into a foul battle.

Every micro-batch looks again at the PAs that it brings pitches of, together with their
earlier pitches (``streaming.arrivals``). A PA closes for good once a set time passes between
two of its pitches by their time of arrival, not by the clock, so a slow or restarted job
gives the same alerts. Pitches corrected or delivered weeks later do not open it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchweave.config import PA_KEY
from pitchweave.sources.schemas import PITCH_LOG
from pitchweave.streaming.arrivals import touched_pitches
from pitchweave.streaming.jobs import read_stream
from pitchweave.streaming.upserts import committed, read_current, write_batch

ALERTS = "game_pk long, at_bat_number int, alerted_at timestamp_ntz, pitch_number int, pitcher long, batter long"
_COLUMNS = ("strikes", "description", "pitcher", "batter")


def foul_battles(pitches: DataFrame, *, min_fouls: int, silence_minutes: int) -> DataFrame:
    """A row of ``ALERTS`` for each PA in which ``min_fouls`` two-strike fouls arrive while it is open.

    ``pitches`` holds each pitch once, as it first arrived.
    """
    arrival = Window.partitionBy(*PA_KEY).orderBy("ingested_at", "pitch_number")
    so_far = arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    silent = F.col("ingested_at") > F.lag("ingested_at").over(arrival) + F.expr(f"INTERVAL {int(silence_minutes)} MINUTES")
    foul = F.coalesce((F.col("strikes") == 2) & (F.col("description") == "foul"), F.lit(False))
    seen = pitches.withColumn("_silent", F.coalesce(silent, F.lit(False))).withColumn("_foul", foul)
    seen = seen.withColumn("_closed", F.max("_silent").over(so_far)).withColumn("_fouls", F.count_if("_foul").over(so_far))
    return seen.where(~F.col("_closed") & F.col("_foul") & (F.col("_fouls") == min_fouls)).select(
        *PA_KEY, F.col("ingested_at").alias("alerted_at"), "pitch_number", "pitcher", "batter"
    )


def alert_foul_battles(
    spark: SparkSession, folder: str, table_dir: str, checkpoint: str, *, min_fouls: int = 3, silence_minutes: int = 30,
    file_glob: str = "*.parquet", max_files: int | None = None, until_done: bool = True,
) -> StreamingQuery:
    """Watch the arriving feed and append each alert to ``table_dir`` once, also across restarts."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        if committed(batch.sparkSession, table_dir, batch_id):
            return
        pitches, touched = touched_pitches(batch, f"{table_dir}/pitches", batch_id, _COLUMNS)
        found = foul_battles(pitches, min_fouls=min_fouls, silence_minutes=silence_minutes)
        if touched is not None:
            found = found.join(raised_alerts(batch.sparkSession, table_dir).select(*PA_KEY), list(PA_KEY), "left_anti")
        write_batch(found, table_dir, batch_id)

    writer = read_stream(spark, folder, file_glob, PITCH_LOG, max_files).writeStream.foreachBatch(sink)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="1 second")
    return writer.start()


def raised_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_current(spark, table_dir, PA_KEY, ALERTS)
