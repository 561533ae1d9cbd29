"""Quality classifier by co-training: one classifier reads the text, the other its page data.

Both begin with the labelled documents. Round by round, each labels those unlabelled
documents of which it is most certain, and the other learns from them. In the end, the two
are calibrated and weighted on labelled documents that neither has seen, and together they
score every document. Only a bounded sample is trained on, on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchweave.llm.calibration import calibrated, probabilities
from pitchweave.llm.store import received, shared
from pitchweave.llm.text import mix, small_batches, utf8

# Documents with a label, and without one, that are trained on at most.
MAX_LABELLED, MAX_UNLABELLED = 8000, 8000
ROUNDS = 4
# How certain a classifier must be of a label that it passes on, and the most per round.
CERTAIN, PASSED_ON = 0.98, 400
# Share of the good documents in the calibration set that must be kept.
KEPT_GOOD = 0.995

CONTENT_BITS = 10
SOURCES, LANGUAGES = 64, 16


def content_view(texts: pa.Array) -> np.ndarray:
    """How often the three-byte sequences of each text fall into each of ``2**CONTENT_BITS`` hash ranges."""
    data, bounds = utf8(texts)
    n, size = len(texts), 1 << CONTENT_BITS
    text = np.repeat(np.arange(n), np.diff(bounds))
    wide = data.astype(np.uint32)
    key = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - CONTENT_BITS)
    inside = text[2:] == text[:-2]
    counts = np.bincount(text[:-2][inside] * size + key[inside], minlength=n * size).reshape(n, size)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def page_view(batch: pa.RecordBatch) -> np.ndarray:
    """Source, language, stated length and line layout of each document; nulls count as values."""
    data, bounds = utf8(batch.column("text"))
    n = batch.num_rows
    length = batch.column("n_chars").cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False)
    lines = np.diff(np.append(0, np.cumsum(data == 10))[bounds]) + 1
    numbers = np.column_stack([np.log1p(np.maximum(length, 0)), np.log(lines), np.log1p(np.diff(bounds) / lines)])
    columns = [numbers]
    for name, size in (("source", SOURCES), ("lang", LANGUAGES)):
        values = batch.column(name).cast(pa.string()).fill_null("").dictionary_encode()
        codes = np.array([int(mix(np.frombuffer(v.encode().ljust(8, b"\0")[-8:], np.uint64))[0]) % size for v in values.dictionary.to_pylist()])
        hot = np.zeros((n, size))
        hot[np.arange(n), codes[values.indices.to_numpy()]] = 1
        columns.append(hot)
    return np.concatenate(columns, 1).astype(np.float32)


@dataclass
class Logistic:
    """A linear classifier of standardised features."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, steps: int = 150, ridge: float = 1e-3) -> Logistic:
        middle, spread = x.mean(0), x.std(0) + 1e-3
        x = np.column_stack([(x - middle) / spread, np.ones(len(x), np.float32)])
        # Both classes weigh the same, however rare one is.
        share = np.where(y > 0, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())).astype(np.float32)
        w, m, v = (np.zeros(x.shape[1], np.float32) for _ in range(3))
        for step in range(1, steps + 1):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            g = x.T @ (share * (p - y)) + ridge * w
            m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
            w = w - 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return cls(middle, spread, w)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.middle) / self.spread) @ self.weights[:-1] + self.weights[-1]


@dataclass
class CoTrained:
    views: list[Logistic]
    single: list[np.ndarray]
    joint: np.ndarray
    threshold: float

    @classmethod
    def fit(cls, views: list[np.ndarray], y: np.ndarray, unlabelled: list[np.ndarray]) -> CoTrained:
        """``views`` has the features of labelled rows for each classifier, ``unlabelled`` those of the others."""
        held = np.random.default_rng(11).random(len(y)) < 0.25
        learned = [(v[~held], y[~held]) for v in views]
        free = np.ones(len(unlabelled[0]), bool)
        for turn in range(ROUNDS + 1):
            models = [Logistic.fit(*known) for known in learned]
            logits = np.column_stack([m.logits(v[held]) for m, v in zip(models, views, strict=True)])
            single = [calibrated(logits[:, [k]], y[held]) for k in range(2)]
            if turn == ROUNDS or not free.any():
                break
            for k, other in ((0, 1), (1, 0)):
                p = probabilities(models[k].logits(unlabelled[k])[:, None], single[k])
                sure = np.flatnonzero(free & (np.maximum(p, 1 - p) >= CERTAIN))
                sure = sure[np.argsort(-np.abs(p[sure] - 0.5), kind="stable")][:PASSED_ON]
                free[sure] = False
                x, labels = learned[other]
                learned[other] = np.concatenate([x, unlabelled[other][sure]]), np.append(labels, p[sure] > 0.5).astype(np.float32)
        joint = calibrated(logits, y[held])
        good = np.sort(probabilities(logits, joint)[y[held] > 0])
        threshold = min(0.5, float(good[int((1 - KEPT_GOOD) * len(good))])) if len(good) else 0.0
        return cls(models, single, joint, threshold)

    def scores(self, views: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Probability of good quality by the text, by the page data, and by both."""
        logits = np.column_stack([m.logits(v) for m, v in zip(self.views, views, strict=True)])
        return probabilities(logits[:, [0]], self.single[0]), probabilities(logits[:, [1]], self.single[1]), probabilities(logits, self.joint)


COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def fit(docs: DataFrame, labels: DataFrame) -> CoTrained | None:
    """Train on samples picked by hash; None if fewer than 20 labelled documents of either quality are found."""
    by_hash = lambda df, most: df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    labelled = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("good"))
    labelled = by_hash(labelled, MAX_LABELLED)
    others = docs.where("doc_id IS NOT NULL").select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti").distinct()
    asked = labelled.union(by_hash(others, MAX_UNLABELLED).withColumn("good", F.lit(-1)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            views = content_view(batch.column("text")), page_view(batch)
            views = [pa.array([r.tobytes() for r in v], pa.binary()) for v in views]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("good"), *views], names=["doc_id", "good", "content", "page"]
            )

    rows = docs.select(*COLUMNS).join(F.broadcast(asked), "doc_id")
    # Repeated ids are trained on once, so the sample stays bounded.
    rows = rows.mapInArrow(features, "doc_id long, good int, content binary, page binary").dropDuplicates(["doc_id"])
    table = rows.toArrow().sort_by("doc_id")
    good = table["good"].to_numpy()
    if min((good == 0).sum(), (good == 1).sum()) < 20:
        return None
    views = [np.frombuffer(b"".join(table[c].to_pylist()), np.float32).reshape(len(good), -1) for c in ("content", "page")]
    known = good >= 0
    return CoTrained.fit([v[known] for v in views], good[known].astype(np.float32), [v[~known] for v in views])


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``content_score``, ``page_score``, ``score`` and ``kept`` for every row of ``docs``.

    Scores are probabilities of good quality. ``kept`` is set so that nearly all good
    documents of the calibration set are kept. Without enough labels, scores are null and
    all rows are kept. Null texts and page data count as empty; other columns are not used.
    """
    sent = shared(docs.sparkSession, fit(docs, labels))
    names = ["doc_id", "content_score", "page_score", "score", "kept"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = received(sent)
        for batch in small_batches(batches):
            if model is None:
                found = [pa.nulls(batch.num_rows, pa.float64())] * 3
                kept = np.ones(batch.num_rows, bool)
            else:
                found = model.scores([content_view(batch.column("text")), page_view(batch)])
                kept = found[2] >= model.threshold
                found = [pa.array(f.astype(float)) for f in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found, pa.array(kept)], names=names)

    schema = "doc_id long, content_score double, page_score double, score double, kept boolean"
    return docs.select(*COLUMNS).mapInArrow(score, schema)
