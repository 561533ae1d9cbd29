"""Feed jobs on changed copies of the sf0.01 tables: folders of parts, missing games, reloads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from pitchweave.config import StudyConfig
from pitchweave.plans import common, feed, streams
from pitchweave.streaming import jobs
from pitchweave.streaming.upserts import compact


@pytest.fixture(scope="module")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def in_parts(spark, sf001, tmp_path_factory):
    """The same tables, each stored as a folder of part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("pitch_log", "pitch_revisions", "games"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(4).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "job",
    [streams.stream_pitch_log, streams.stream_extended_pa_counts, streams.stream_pitch_revisions],
    ids=lambda f: f.__name__,
)
def test_streams_read_a_folder_of_parts_like_one_file(spark, sf001, in_parts, job):
    one = rows_of_spark(job(spark, sf001))
    assert one and rows_of_spark(job(spark, in_parts)) == one


def test_streamed_sequences_equal_the_batch_job_before_and_after_compaction(spark, in_parts, tmp_path):
    table = str(tmp_path / "table")
    source = f"{in_parts}/pitch_log.parquet"
    jobs.ingest_pa_sequences(spark, source, table, str(tmp_path / "checkpoint"), max_files=2).awaitTermination()
    got = jobs.current_sequences(spark, table)
    want = common.sequences(spark, in_parts, StudyConfig(min_pitches=0)).select(*got.columns)
    # Some PAs change batter part way through and have a sequence for each.
    assert want.groupBy("pa_id").count().where("count > 1").count() > 0
    assert rows_of_spark(got) == rows_of_spark(want)
    compact(spark, table, ("game_pk", "at_bat_number"), jobs.PA_SEQUENCES)
    assert rows_of_spark(jobs.current_sequences(spark, table)) == rows_of_spark(want)


def test_unscheduled_games_keep_their_extended_pas(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/pitch_log.parquet").write.parquet(f"{tmp_path}/pitch_log.parquet")
    spark.read.parquet(f"{sf001}/games.parquet").where("game_pk % 3 = 0").write.parquet(f"{tmp_path}/games.parquet")
    sums = [F.sum(c) for c in ("pitches", "excluded", "extended_pas")]
    fewer = feed.pitches_by_game_type(spark, str(tmp_path))
    assert fewer.agg(*sums).first() == feed.pitches_by_game_type(spark, sf001).agg(*sums).first()
    assert fewer.where("game_type IS NULL").agg(F.sum("extended_pas")).first()[0] > 0


def test_corrections_survive_a_reload_and_apply_twice_alike(spark, in_parts):
    first = rows_of_spark(feed.apply_pitch_revisions(spark, in_parts))
    clean = rows_of_spark(feed.load_pitch_log(spark, in_parts))
    assert rows_of_spark(feed.revised_pitches(spark, in_parts)) == first
    assert rows_of_spark(feed.apply_pitch_revisions(spark, in_parts)) == first
    assert rows_of_spark(feed.loaded_pitches(spark, in_parts)) == clean
