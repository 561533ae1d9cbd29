"""The study on a hand-made feed whose answers were worked out by hand."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hand_fixture import PAS, pitch_rows, write_feed
from pitchweave.config import StudyConfig
from pitchweave.operators import encoding as enc
from pitchweave.operators import reports as rep
from pitchweave.plans import common, modeling, sampling, study
from pitchweave.plans import feed as feed_jobs
from pitchweave.sources.sinks import sectioned_report, write_report_csv

CFG = StudyConfig(min_pitches=30)


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    return write_feed(spark, str(tmp_path_factory.mktemp("hand")))


def _seqs(spark, folder, cfg=CFG):
    return {r["pa_id"].split("_")[-1]: r for r in common.sequences(spark, folder, cfg).collect()}


def test_sequences_tokens_labels_and_drops(spark, feed):
    seqs = _seqs(spark, feed)
    assert set(seqs) == {"1", "2", "6", "7", "9", "10"}
    assert seqs["1"]["tokens"] == ["FF_0", "SL_0", "FF_1", "CH_0"] and seqs["1"]["outcome"] == 1
    assert seqs["2"]["tokens"] == ["SL_0", "SL_0", "CH_0", "SL_1", "FF_1", "CH_0"] and seqs["2"]["outcome"] == 0
    assert seqs["6"]["tokens"] == ["FF_0", "FF_0", "FF_1", "FF_0"] and seqs["6"]["outcome"] == 0
    assert seqs["7"]["tokens"] == ["FF_1", "SL_0"]
    assert seqs["9"]["tokens"] == ["SL_0", "CH_0", "SL_1", "SL_0"] and seqs["9"]["outcome"] == 1
    assert seqs["1"]["pa_id"] == "2022-04-07_A0_H0_1_1"


def test_cohort_counts_and_workload_boundary(spark, feed, tmp_path):
    cohort = common.cohort(spark, feed, CFG)
    assert cohort.select("pitch_count").distinct().collect()[0][0] == 32
    assert common.sequences(spark, feed, StudyConfig(min_pitches=32)).count() == 6
    assert common.sequences(spark, feed, StudyConfig(min_pitches=33)).count() == 0


def test_extension_of_pa2(spark, feed):
    cohort = common.cohort(spark, feed, CFG)
    ext = cohort.where(F.col("at_bat_number") == 2).select("extended_pa_length").distinct().collect()
    assert [r[0] for r in ext] == [2]


def test_vocabulary_grid_and_encoding(spark, feed):
    merged = modeling.merged_checkpoint(spark, feed, CFG)
    vocab = enc.fit_vocabulary(merged)
    assert vocab.longest == 6 and vocab.size == 6
    assert list(vocab.tokens) == ["CH_0", "CH_1", "FF_0", "FF_1", "SL_0", "SL_1"]
    grid = enc.feature_grid(enc.vocabulary(merged), modeling.explode_positions(merged))
    assert grid.count() == 36 and grid.where(~F.col("observed")).count() == 21
    encoded, _ = modeling.encoded_frame(spark, feed, CFG)
    ids = {r["pa_id"].split("_")[-1] for r in encoded.collect()}
    assert ids == {"1", "2", "6", "9", "10"}
    row = encoded.where(F.col("pa_id").endswith("_1_1")).first()
    # FF_0 at 1, SL_0 at 2, FF_1 at 3, CH_0 at 4.
    assert row["active"] == [2, 6 + 4, 12 + 3, 18 + 0]


def test_fixed_scorer_reports(spark, feed):
    scored, vocab = modeling.scored_fixed(spark, feed, CFG)
    cells = {r["pa_id"].split("_")[-1]: r["cell"] for r in scored.collect()}
    assert cells == {"1": "FN", "2": "FP", "6": "TN", "9": "TP", "10": "TP"}
    prec = modeling.log_loss_and_precision(scored).first()["precision"]
    assert abs(prec - 2 / 3) < 1e-12
    rates = {r["length"]: r for r in rep.rates_by_length(rep.confusion_by_length(scored, 4, 6)).collect()}
    assert (rates[4]["tpr"], rates[4]["tnr"], rates[4]["fpr"], rates[4]["fnr"]) == (0.6667, 1.0, 0.0, 0.3333)
    assert all(rates[5][k] is None for k in ("tpr", "tnr", "fpr", "fnr"))
    assert (rates[6]["tnr"], rates[6]["fpr"], rates[6]["tpr"], rates[6]["fnr"]) == (0.0, 1.0, None, None)
    top = rep.sequence_counts(scored).where("cell = 'TP' AND rank = 1").first()
    assert top["count"] == 2 and top["sequence"] == "SL_0 CH_0 SL_1 SL_0"


def test_sampling_sizes(spark, feed):
    over = sampling.oversample_minority(spark, feed, CFG)
    assert over.count() == 6
    assert sorted(r[0] for r in over.groupBy("outcome").count().select("count").collect()) == [3, 3]
    split = sampling.split_samples(spark, feed, CFG)
    assert {r["split"]: r["count"] for r in split.groupBy("split").count().collect()} == {"train": 5, "test": 1}


def test_blocked_drop_keeps_everything_when_nothing_is_blocked(spark, tmp_path):
    rows = pitch_rows([pa for pa in PAS if pa[0] != 5])
    folder = write_feed(spark, str(tmp_path), rows)
    assert common.sequences(spark, folder, StudyConfig(min_pitches=1)).count() == 6


def test_batter_change_splits_and_merges_in_batter_order(spark, tmp_path):
    rows = [list(r) for r in pitch_rows()]
    for r in rows:
        if r[8] == 2 and r[9] >= 4:
            r[7] = 400  # lower batter id for the second half of PA 2
    folder = write_feed(spark, str(tmp_path), [tuple(r) for r in rows])
    seqs = common.sequences(spark, folder, CFG).where(F.col("pa_id").endswith("_1_2")).collect()
    assert len(seqs) == 2
    merged = common.merged(spark, folder, CFG).where(F.col("pa_id").endswith("_1_2")).first()
    assert merged["batters"] == [400, 502]
    assert merged["tokens"] == ["SL_1", "FF_1", "CH_0", "SL_0", "SL_0", "CH_0"]


def test_null_event_on_last_pitch_is_label_zero(spark, tmp_path):
    pas = [(9, "SL:S CH:S SL:F SL:X", "field_out", {"events": {4: None, 2: "field_out"}})]
    pas += [pa for pa in PAS if pa[0] != 9]
    folder = write_feed(spark, str(tmp_path), pitch_rows(pas))
    seqs = _seqs(spark, folder)
    assert seqs["9"]["outcome"] == 0


def test_missing_and_empty_types(spark, tmp_path):
    pas = [(9, "SL:S CH:S SL:F SL:X", "field_out", {"types": {2: None}})]
    pas += [(10, "SL:S CH:S SL:F SL:X", "strikeout", {"types": {2: ""}})]
    pas += [pa for pa in PAS if pa[0] not in (9, 10)]
    folder = write_feed(spark, str(tmp_path), pitch_rows(pas))
    seqs = _seqs(spark, folder)
    assert seqs["9"]["tokens"] == ["SL_0", "NA_0", "SL_1", "SL_0"]
    assert "10" not in seqs


def test_foul_bunt_extends_without_flag(spark, tmp_path):
    pas = [(1, "FF:S SL:S FF:F CH:X", "strikeout", {"descriptions": {3: "foul_bunt"}})]
    pas += [pa for pa in PAS if pa[0] != 1]
    folder = write_feed(spark, str(tmp_path), pitch_rows(pas))
    seqs = _seqs(spark, folder)
    assert seqs["1"]["tokens"] == ["FF_0", "SL_0", "FF_0", "CH_0"]


def test_long_pa_orders_positions_numerically(spark, tmp_path):
    long_pa = (11, "FF:S SL:S " + "FF:F " * 9 + "CH:X", "strikeout", {})
    folder = write_feed(spark, str(tmp_path), pitch_rows(PAS + [long_pa]))
    merged = modeling.merged_checkpoint(spark, folder, CFG)
    vocab = enc.fit_vocabulary(merged)
    grid = enc.feature_grid(enc.vocabulary(merged), modeling.explode_positions(merged)).orderBy("feature_index").select("feature").collect()
    names = [r[0] for r in grid]
    assert names.index("2_CH_0") < names.index("10_CH_0")
    collapsed = enc.collapse_flags(F.col("tokens"))
    row = merged.where(F.col("pa_id").endswith("_1_11")).select(collapsed.alias("c")).first()["c"]
    assert row[0] == "1_FF" and row[10] == "11_FF" and len(row) == 12


def test_results_do_not_depend_on_input_order(spark, tmp_path):
    rows = list(reversed(pitch_rows()))
    folder = write_feed(spark, str(tmp_path), rows)
    a = sorted((r["pa_id"], tuple(r["tokens"])) for r in common.sequences(spark, folder, CFG).collect())
    folder2 = write_feed(spark, str(tmp_path / "b"), pitch_rows())
    b = sorted((r["pa_id"], tuple(r["tokens"])) for r in common.sequences(spark, folder2, CFG).collect())
    assert a == b


def test_conflicting_copies_fail_the_sequences_job(spark, tmp_path):
    rows = pitch_rows()
    bad = list(rows[0])
    bad[15] = "SL"  # a second delivery of pitch 1 of PA 1 that disagrees on its type
    bad[25] = bad[25].replace(second=59)
    folder = write_feed(spark, str(tmp_path), rows + [tuple(bad)])
    with pytest.raises(Exception, match="conflicting"):
        study.extended_pa_sequences(spark, folder, CFG).collect()
    # Analyses count the earliest copy once instead of failing.
    assert _seqs(spark, folder)["1"]["tokens"] == ["FF_0", "SL_0", "FF_1", "CH_0"]


def test_repeated_deliveries_count_once(spark, tmp_path):
    rows = pitch_rows()
    again = [tuple(list(r[:25]) + [r[25].replace(hour=23)]) for r in rows[:10]]
    folder = write_feed(spark, str(tmp_path), rows + again + rows[:3])
    assert common.sequences(spark, folder, CFG).count() == 6


def test_foul_streaks_match_a_brute_force_count(spark, feed):
    got = {r["longest_streak"]: (r["pas"], r["extended"]) for r in feed_jobs.foul_streak_lengths(spark, feed).collect()}
    by_pa: dict = {}
    for r in sorted(pitch_rows(), key=lambda r: (r[0], r[8], r[9])):
        by_pa.setdefault((r[0], r[8]), []).append(r)
    want: dict = {}
    for rows in by_pa.values():
        best = cur = 0
        for r in rows:
            cur = cur + 1 if (r[22] == "foul" and r[14] == 2) else 0
            best = max(best, cur)
        last = rows[-1]
        extended = last[9] - (last[13] + last[14] + 1) > 0
        pas, ext = want.get(best, (0, 0))
        want[best] = (pas + 1, ext + int(extended))
    assert got == want
    assert 2 in got  # PA 2 fouls off two pitches in a row with two strikes


def test_report_csv_has_four_titled_quoted_sections(spark, feed, tmp_path):
    scored, vocab = modeling.scored_fixed(spark, feed, CFG)
    report = sectioned_report(rep.ranked_rates(rep.position_rates(scored), vocab), vocab.longest)
    out = str(tmp_path / "report")
    write_report_csv(report, out)
    (name,) = [f for f in os.listdir(out) if f.endswith(".csv")]
    lines = open(os.path.join(out, name), encoding="utf-8").read().splitlines()
    header = lines[0].split(",")
    assert header[:3] == ['"type"', '"count_1"', '"rate_1"'] and len(header) == 1 + 2 * vocab.longest
    titles = [ln.split(",")[0] for ln in lines if ln.split(",")[0] == ln.split(",")[1]]
    assert titles == ['"True Positives"', '"True Negatives"', '"False Positives"', '"False Negatives"']
    assert len(lines) == 1 + 4 * (vocab.size + 1)


def test_pitcher_load_counts_earlier_pitches_of_the_last_pitchs_pitcher(spark, tmp_path):
    """PAs 1 to 3 hold 4, 6 and 3 pitches, so 0, 4 and 10 came before them.

    PA 4 ends with another pitcher, who has thrown none before. PAs 1, 2 and 4 are extended.
    """
    folder = write_feed(spark, str(tmp_path), pitch_rows(PAS[:4]))
    rows = {r.pitches_before: r for r in feed_jobs.extension_by_pitcher_game_load(spark, folder, step=5).collect()}
    assert {k: (r.pas, r.extended) for k, r in rows.items()} == {0: (3, 3), 10: (1, 0)}
