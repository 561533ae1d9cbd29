"""Physical plans: no Python outside the model jobs, pruned scans, PA-keyed shuffles, map-side copy collapse."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from pitchweave.operators.encoding import Vocabulary, token_major_tensor
from pitchweave.plans import common, feed, modeling, study

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def sf001(data_root):
    return f"{data_root}/sf0.01"


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        study.token_mix_by_outcome,
        study.top_sequences_by_pitcher,
        feed.batter_extension_profile,
        feed.pitcher_repertoire,
        feed.game_coverage,
        modeling.ranked_rate_report,
        modeling.sequence_counts,
        modeling.length_rule_confusion,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation_outside_models(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(common.merged(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        cols = {c.split(":")[0] for c in schema.split(",")}
        assert "des" not in cols and "release_speed" not in cols and "plate_x" not in cols


def test_sequences_need_no_shuffle_beyond_the_pa_partitioning(spark, sf001):
    plan = _plan(common.merged(spark, sf001))
    exchanges = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert exchanges
    # Pitch versions are hashed on keys led by the PA key, then the feed is
    # hash-partitioned by the PA key; the only other exchange is the small
    # pitcher-season count feeding the broadcast.
    keys = [tuple(k.strip().split("#")[0] for k in e.split(",")[:-1]) for e in exchanges]
    assert all(k[:2] == ("game_pk", "at_bat_number") or set(k) <= {"pitcher", "game_year"} for k in keys), keys
    assert "BroadcastHashJoin" in plan


def test_copies_collapse_before_the_first_shuffle(spark, sf001):
    """The copy collapse is a partial aggregate under the first exchange, not a window."""
    plan = _plan(common.pitches(spark, sf001)).split("\n\n")[0]
    lines = [ln for ln in plan.splitlines() if ln.strip()]
    first_exchange = max(i for i, ln in enumerate(lines) if "Exchange" in ln)
    below = "\n".join(lines[first_exchange:])
    assert "HashAggregate" in below and "Window" not in below


@pytest.mark.parametrize("job", [feed.game_header_mismatch, feed.pitches_by_game_type], ids=lambda f: f.__name__)
def test_schedule_joins_see_per_game_counts_not_pitches(spark, sf001, job):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        job(spark, sf001).explain()
    lines = out.getvalue().splitlines()
    joins = [i for i, ln in enumerate(lines) if "Join" in ln and "Exchange" not in ln]
    assert joins
    for i in joins:
        below = [ln for ln in lines[i + 1 :] if "HashAggregate" in ln or "Window" in ln]
        assert below and "HashAggregate" in below[0], lines[i]


# What every job needs to count a pitch once.
KEY = {"game_pk", "at_bat_number", "pitch_number", "ingested_at"}


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (feed.game_coverage, set()),
        (feed.pa_gap_audit, set()),
        (feed.late_arrival_audit, {"game_date", "game_year"}),
        (feed.game_header_mismatch, {"game_date", "away_team", "home_team"}),
        (feed.excluded_date_audit, {"game_date"}),
        (feed.pitch_type_shares, {"pitch_type"}),
        (feed.two_strike_foul_rate_by_pitch_type, {"strikes", "pitch_type", "description"}),
        (study.single_pitcher_pas, {"game_date", "away_team", "home_team", "pitcher"}),
        (study.read_pitches_excluding_dates, {"game_date", "pitcher"}),
        (study.pitcher_season_workload, {"game_date", "game_year", "away_team", "home_team", "pitcher"}),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_audits_scan_and_shuffle_only_their_columns(spark, sf001, job, columns):
    plan = _plan(job(spark, sf001))
    scans = [s for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan) if "pitch_number" in s]
    assert scans and all({c.split(":")[0] for c in s.split(",")} <= KEY | columns for s in scans)


def test_conflict_check_shuffles_a_digest_of_the_other_columns(spark, sf001):
    plan = _plan(common.pitches(spark, sf001, columns=("pitcher",), fail_on_conflict=True))
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert keys and "sha2(" in plan and not any(c in k for k in keys for c in ("des#", "release_speed#", "events#"))


def test_pitcher_load_reads_the_feed_once(spark, sf001):
    assert len(re.findall(r"^\(\d+\) Scan parquet", _plan(feed.extension_by_pitcher_game_load(spark, sf001)), re.M)) == 1


def test_tensors_are_made_for_whole_batches(spark):
    vocab = Vocabulary(("CH_0", "CH_1", "FF_0"), 2)
    rows = spark.createDataFrame([(1, [0, 5]), (2, []), (3, None), (4, [2, 6, 1])], "id int, active array<int>").coalesce(1)
    made = rows.select("id", token_major_tensor("active", vocab).alias("x"))
    assert "ArrowEvalPython" in _plan(made)
    none = [[0.0, 0.0]] * 3
    # Index 6 lies beyond the longest sequence.
    assert {r["id"]: r["x"] for r in made.collect()} == {
        1: [[1.0, 0.0], [0.0, 0.0], [0.0, 1.0]], 2: none, 3: none, 4: [[0.0, 0.0], [1.0, 0.0], [1.0, 0.0]]
    }
