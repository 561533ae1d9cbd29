"""The predictions CSV round-trips: header, labels, predictions and one-hot features."""

from __future__ import annotations

from pitchweave.operators.encoding import Vocabulary
from pitchweave.sources.sinks import write_predictions_csv


def test_predictions_csv_round_trip(spark, tmp_path):
    vocab = Vocabulary(("CH_0", "CH_1", "FF_0", "FF_1"), 2)
    # Made-up scored samples: active holds feature indices (position - 1) * F + token index.
    rows = [(1, 1, [2, 5]), (0, 1, [0]), (1, 0, []), (0, 0, [3, 7])]
    scored = spark.createDataFrame(rows, "label int, prediction int, active array<int>").repartition(3)
    path = str(tmp_path / "predictions")
    write_predictions_csv(scored, vocab, path)
    back = spark.read.option("header", True).csv(path)
    names = [f"{p}_{t}" for p in (1, 2) for t in vocab.tokens]
    assert back.columns == ["label", "prediction", *names]
    got = sorted(
        (int(r["label"]), int(r["prediction"]), [i for i, n in enumerate(names) if r[n] == "1"]) for r in back.collect()
    )
    assert got == sorted((a, b, list(c)) for a, b, c in rows)
    assert all(r[n] in ("0", "1") for r in back.collect() for n in names)
