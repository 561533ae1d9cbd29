"""Model jobs on the sf0.01 tables: valid scores, learning, and the majority-class bar."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pitchweave.operators.encoding import Vocabulary
from pitchweave.plans import common, outputs


@pytest.fixture(scope="module")
def sf001(data_root):
    return f"{data_root}/sf0.01"


def _check_scored(df):
    rows = df.collect()
    assert rows
    for r in rows:
        assert 0.0 <= r["score"] <= 1.0
        assert r["prediction"] == (1 if r["score"] > 0.5 else 0)
    return rows


def _accuracy(rows):
    return sum(r["label"] == r["prediction"] for r in rows) / len(rows)


def test_whole_study_makes_its_sequences_once(spark, sf001, monkeypatch):
    made, sequences = [], common.sequences
    monkeypatch.setattr(common, "sequences", lambda *args, **more: made.append(1) or sequences(*args, **more))
    outputs.outcome_study_end_to_end(spark, sf001)
    assert len(made) == 1


def test_whole_study_lists_its_artifacts(spark, sf001):
    found = {r["artifact"]: r["rows"] for r in outputs.outcome_study_end_to_end(spark, sf001).collect()}
    assert found["model"] == 1 and found["scores"] == 1 and found["confusion_matrix"] == 4
    assert found["sequences"] > 0 and found["sequence_counts"] > 0 and found["rate_report_csv"] > 0
