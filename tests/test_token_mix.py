"""The stored token mix equals a full recount after every batch of corrections."""

from __future__ import annotations

import datetime as dt

from compare import assert_same, duck, rows_of_spark
from hand_fixture import pitch_rows
from pitchweave.config import StudyConfig
from pitchweave.operators.cohort import extended_cohort
from pitchweave.operators.reports import count_and_rate
from pitchweave.operators.revisions import apply_revisions
from pitchweave.operators.sequences import build_sequences, drop_blocked_sequences, explode_positions, merge_by_pa
from pitchweave.plans import streams, streams_sql
from pitchweave.plans.feed import clean_pitches
from pitchweave.sources.schemas import PITCH_LOG, PITCH_REVISIONS
from pitchweave.streaming.token_mix import correct_mix, current_mix, start_mix

T0 = dt.datetime(2022, 5, 1)
# Corrections made up for the test: (id, PA, pitch, action, field, value, hours after T0), batch by batch.
BATCHES = [
    # A token changes, an out becomes a hit, a blocked type lets a PA in; one names a pitch that does not exist.
    [(1, 1, 1, "update", "pitch_type", "CU", 1), (2, 3, 3, "update", "events", "single", 1), (3, 5, 2, "update", "pitch_type", "FF", 1),
     (4, 99, 1, "update", "description", "foul", 1)],
    # A deleted pitch shifts positions and takes its pitcher below the workload: no PA is left.
    [(5, 2, 3, "delete", "events", None, 2)],
    # An older correction arrives late and one arrives again: neither changes anything.
    [(6, 1, 1, "update", "pitch_type", "SI", 0), (1, 1, 1, "update", "pitch_type", "CU", 1)],
    # The deleted pitch is revived by a later correction.
    [(7, 2, 3, "update", "description", "foul", 3), (8, 6, 4, "update", "pitch_type", None, 3)],
]


def _recount(pitches, cfg):
    seqs = build_sequences(extended_cohort(pitches, cfg, workload_bound=100))
    pos = explode_positions(merge_by_pa(drop_blocked_sequences(seqs, cfg.blocked_types)))
    return count_and_rate(pos, "token", ("outcome", "position")).select("outcome", "position", "token", "count", "rate")


def test_counts_equal_a_recount_after_every_batch(spark, tmp_path):
    clean = clean_pitches(spark.createDataFrame(pitch_rows(), PITCH_LOG)).persist()
    # Every pitch of the one pitcher is needed; PA 4 had two pitchers and PA 8 lies on an excluded date.
    cfg = StudyConfig(min_pitches=clean.where("at_bat_number NOT IN (4, 8)").count())
    table, log = str(tmp_path), []
    start_mix(clean, table, cfg)
    assert rows_of_spark(current_mix(spark, table)) == rows_of_spark(_recount(clean, cfg))
    sizes = []
    for n, batch in enumerate(BATCHES, 1):
        rows = [(i, 2 if pa == 8 else 1, pa, number, *what, T0 + dt.timedelta(hours=h)) for i, pa, number, *what, h in batch]
        log += rows
        arrived = spark.createDataFrame(rows, PITCH_REVISIONS)
        for _ in range(2):  # a replayed batch is not applied again
            correct_mix(arrived, clean, table, n, cfg)
        got = rows_of_spark(current_mix(spark, table))
        assert got == rows_of_spark(_recount(apply_revisions(clean, spark.createDataFrame(log, PITCH_REVISIONS)), cfg))
        sizes.append(len(got))
    assert [n > 0 for n in sizes] == [True, False, False, True]


def test_streamed_mix_matches_expected_sql(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = streams.corrected_token_mix(spark, folder)
    assert_same(got, duck(folder), streams_sql.CORRECTED_TOKEN_MIX_SQL)
