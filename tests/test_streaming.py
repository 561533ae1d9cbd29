"""Streaming jobs end where the batch jobs end, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from hand_fixture import pitch_rows
from pitchweave.config import PITCH_KEY, StudyConfig
from pitchweave.operators.cohort import pa_facts
from pitchweave.operators.pitches import distinct_pitches
from pitchweave.plans import common
from pitchweave.plans.feed import clean_pitches
from pitchweave.operators.revisions import apply_revisions
from pitchweave.sources.schemas import PITCH_LOG, PITCH_REVISIONS
from pitchweave.streaming import arrivals, jobs
from pitchweave.streaming.alerts import alert_foul_battles
from pitchweave.streaming.upserts import committed_paths, compact, read_current, write_batch


def _write_parts(spark, folder, rows, parts, prefix="part"):
    """Write ``rows`` as ``parts`` single Parquet files placed directly in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        staging = tempfile.mkdtemp(prefix="stage-")
        spark.createDataFrame(chunk, PITCH_LOG).coalesce(1).write.mode("append").parquet(staging)
        (data,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
        shutil.move(os.path.join(staging, data), os.path.join(folder, f"{prefix}-{i:03d}.parquet"))


@pytest.fixture()
def feed_rows():
    rows = pitch_rows()
    # Re-deliveries arriving later, and one exact copy: all made up for the test.
    again = [tuple(list(r[:25]) + [r[25].replace(hour=23)]) for r in rows[:8]]
    return rows + again + rows[:2]


def test_ingest_resumes_after_stop_without_loss_or_duplicates(spark, tmp_path, feed_rows):
    src = str(tmp_path / "src")
    _write_parts(spark, src, feed_rows[:30], 2)
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    jobs.ingest_pitches(spark, src, table, ck, max_files=1).awaitTermination()
    _write_parts(spark, src, feed_rows[30:], 3, prefix="late")
    jobs.ingest_pitches(spark, src, table, ck, max_files=1).awaitTermination()
    got = jobs.current_pitches(spark, table)
    want = clean_pitches(spark.createDataFrame(feed_rows, PITCH_LOG)).select(*got.columns)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_pitch_jobs_hold_no_rows_in_memory_between_batches(spark, tmp_path, feed_rows):
    src = str(tmp_path / "src")
    _write_parts(spark, src, feed_rows, 2)
    for job in (jobs.ingest_pitches, jobs.ingest_pa_sequences, jobs.ingest_pa_facts, alert_foul_battles):
        table, ck = str(tmp_path / job.__name__), tmp_path / f"{job.__name__}-ck"
        job(spark, src, table, str(ck), max_files=1).awaitTermination()
        assert (ck / "commits").exists() and not (ck / "state").exists()


def test_stored_pitches_survive_compaction(spark, tmp_path, feed_rows, monkeypatch):
    monkeypatch.setattr(arrivals, "COMPACT_EVERY", 2)
    src, store = str(tmp_path / "src"), str(tmp_path / "table")
    _write_parts(spark, src, feed_rows[::-1], 5)
    jobs.ingest_pa_sequences(spark, src, store, str(tmp_path / "ck"), max_files=1).awaitTermination()
    assert len(committed_paths(spark, f"{store}/pitches")) == 2
    jobs.ingest_pa_sequences(spark, src, str(tmp_path / "once"), str(tmp_path / "ck2")).awaitTermination()
    want = rows_of_spark(jobs.current_sequences(spark, str(tmp_path / "once")))
    assert want and rows_of_spark(jobs.current_sequences(spark, store)) == want


def test_replayed_batch_is_not_applied_twice(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_batch(df, str(tmp_path), 0)
    write_batch(df.withColumn("v", F.lit("changed")), str(tmp_path), 0)
    got = read_current(spark, str(tmp_path), ["k"], "k int, v string").orderBy("k").collect()
    assert [(r.k, r.v) for r in got] == [(1, "a"), (2, "b")]


def test_compaction_keeps_the_current_rows_and_shortens_reads(spark, tmp_path):
    table, schema = str(tmp_path), "k int, v string, gone boolean"

    def current():
        return sorted((r.k, r.v) for r in read_current(spark, table, ["k"], schema, deleted_col="gone").collect())

    write_batch(spark.createDataFrame([(1, "a", False), (2, "b", False), (3, "c", False)], schema), table, 0)
    write_batch(spark.createDataFrame([(2, "b2", False), (3, None, True)], schema), table, 1)
    before = current()
    assert compact(spark, table, ["k"], schema, deleted_col="gone") == 1
    assert compact(spark, table, ["k"], schema, deleted_col="gone") == 1
    assert len(committed_paths(spark, table)) == 1
    assert current() == before == [(1, "a"), (2, "b2")]
    # Later batches apply on top of the base: an update, a revived key and a delete.
    write_batch(spark.createDataFrame([(1, "a2", False), (3, "c2", False), (2, None, True)], schema), table, 2)
    assert len(committed_paths(spark, table)) == 2
    assert current() == [(1, "a2"), (3, "c2")]


def test_sequences_stream_matches_batch_job(spark, tmp_path, feed_rows):
    src = str(tmp_path / "src")
    _write_parts(spark, src, feed_rows, 4)
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    jobs.ingest_pa_sequences(spark, src, table, ck, max_files=1).awaitTermination()
    got = jobs.current_sequences(spark, table)
    batch_dir = str(tmp_path / "batch")
    spark.createDataFrame(feed_rows, PITCH_LOG).write.parquet(f"{batch_dir}/pitch_log.parquet")
    want = common.sequences(spark, batch_dir, StudyConfig(min_pitches=0)).select(*got.columns)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_pa_counts_stream_matches_batch(spark, tmp_path, feed_rows):
    src = str(tmp_path / "src")
    _write_parts(spark, src, list(reversed(feed_rows)), 3)
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    jobs.ingest_pa_facts(spark, src, table, ck, max_files=1).awaitTermination()
    got = jobs.extended_pa_counts(spark, table)
    facts = pa_facts(distinct_pitches(spark.createDataFrame(feed_rows, PITCH_LOG)))
    ext = F.col("extended_pa_length") > 0
    want = facts.groupBy("pitcher", "game_date").agg(
        F.count(F.lit(1)).alias("pas"), F.count_if(ext).alias("extended"), F.count_if(ext & (F.col("outcome") == 1)).alias("extended_outs")
    )
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))
    assert set(PITCH_KEY) <= set(PITCH_LOG.fieldNames())


def test_revision_stream_matches_batch_merge_across_restarts(spark, tmp_path):
    pitches = clean_pitches(spark.createDataFrame(pitch_rows(), PITCH_LOG))
    t0 = dt.datetime(2022, 5, 1)
    # Correction rows made up for the test; revision 3 arrives twice.
    log = [
        (1, 1, 1, 1, "update", "pitch_type", "SL", t0),
        (2, 1, 1, 2, "delete", "pitch_type", None, t0),
        (3, 1, 2, 1, "update", "events", "single", t0),
        (4, 1, 1, 1, "update", "pitch_type", "CH", t0 + dt.timedelta(hours=2)),
        (3, 1, 2, 1, "update", "events", "single", t0),
        (5, 1, 99, 1, "update", "description", "foul", t0),
    ]
    src = str(tmp_path / "src")
    os.makedirs(src)
    for i, chunk in enumerate((log[:3], log[3:])):
        staging = tempfile.mkdtemp(prefix="stage-")
        spark.createDataFrame(chunk, PITCH_REVISIONS).coalesce(1).write.mode("append").parquet(staging)
        (data,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
        shutil.move(os.path.join(staging, data), os.path.join(src, f"rev-{i}.parquet"))
        jobs.ingest_revisions(spark, src, str(tmp_path / "table"), str(tmp_path / "ck"), max_files=1).awaitTermination()
    got = jobs.revised_pitches(spark, pitches, str(tmp_path / "table"))
    want = apply_revisions(pitches, spark.createDataFrame(log, PITCH_REVISIONS))
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)
