"""The pitches that a streaming job has seen, kept in a table instead of in memory.

A job that looks at whole plate appearances stores each micro-batch's pitches here and gets
back all pitches of the PAs that the batch touched. Earlier pitches are read only from the
range of games in the batch, which the files' statistics narrow down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchweave.config import PA_KEY, PITCH_KEY
from pitchweave.operators.pitches import by_plate_appearance, distinct_pitches
from pitchweave.streaming.upserts import batch_path, committed_paths, compact, write_batch

# After so many batches the stored ones are merged, so that a long run keeps reading few files.
COMPACT_EVERY = 100


def touched_pitches(
    batch: DataFrame, store_dir: str, batch_id: int, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """All pitches so far, first arrivals only, of the PAs in ``batch``, partitioned by PA; and these PAs.

    The PAs are None as long as no other batch is stored. A replayed batch is stored once.
    """
    spark = batch.sparkSession
    first = lambda df: distinct_pitches(df, columns=columns).select(*PITCH_KEY, "ingested_at", *columns)
    write_batch(first(batch), store_dir, batch_id)
    path = batch_path(spark, store_dir, batch_id)
    new = spark.read.parquet(path).drop("_batch")
    others = [p for p in committed_paths(spark, store_dir) if p != path]
    if not others:
        return by_plate_appearance(new), None
    touched = new.select(*PA_KEY).distinct()
    low, high = new.agg(F.min("game_pk"), F.max("game_pk")).first()
    old = spark.read.parquet(*others).drop("_batch").where(F.col("game_pk").between(low, high))
    pitches = first(new.unionByName(old.join(touched, list(PA_KEY), "left_semi")))
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        compact(spark, store_dir, PITCH_KEY, batch.select(*PITCH_KEY, "ingested_at", *columns).schema.simpleString(), merge=first)
    return pitches, touched
