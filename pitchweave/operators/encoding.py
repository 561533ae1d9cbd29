"""One-hot encoding of merged sequences by position and token.

The vocabulary is every observed pitch type with both flag values, sorted by code
point; F is its size and T the longest sequence. Feature ``(p, token)`` has index
``(p - 1) * F + token_index``, so position 2 precedes position 10. An encoded row
stores only its active indices (one per position): a sparse form that never
materialises the T * F wide columns, which would exceed whole-stage codegen's field
limit and waste memory. Dense layouts are produced per row on demand.

The vocabulary is a table of its own. Encoding takes it as model state, like a fitted
``CountVectorizer``, since the model's weights belong to its tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchweave.functions.columns import token_type


@dataclass(frozen=True)
class Vocabulary:
    tokens: tuple[str, ...]
    longest: int
    observed: frozenset[str] = frozenset()

    @property
    def size(self) -> int:
        return len(self.tokens)

    def to_dict(self) -> dict:
        return {"tokens": list(self.tokens), "longest": self.longest, "observed": sorted(self.observed)}

    @staticmethod
    def from_dict(d: dict) -> Vocabulary:
        return Vocabulary(tuple(d["tokens"]), int(d["longest"]), frozenset(d.get("observed", ())))

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row per token: token and token_index."""
        return spark.createDataFrame([(t, i) for i, t in enumerate(self.tokens)], "token string, token_index int")


def vocabulary(merged: DataFrame) -> DataFrame:
    """One row per token: token, token_index, pitch_type, flag, observed, f (their number) and t (the longest sequence).

    Every observed pitch type is listed with both flags, sorted by code point.
    """
    seen = merged.select(F.explode("tokens").alias("token")).distinct().withColumn("observed", F.lit(True))
    types = seen.select(token_type(F.col("token")).alias("pitch_type")).distinct()
    tokens = types.withColumn("flag", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "token", F.concat_ws("_", "pitch_type", F.col("flag").cast("string"))
    )
    # Windows over the distinct tokens only; one aggregate row gives the longest sequence.
    every = Window.partitionBy()
    longest = merged.agg(F.coalesce(F.max(F.size("tokens")), F.lit(0)).alias("t"))
    return tokens.join(seen, "token", "left").crossJoin(F.broadcast(longest)).select(
        "token",
        (F.row_number().over(every.orderBy("token")) - 1).alias("token_index"),
        "pitch_type",
        "flag",
        F.coalesce("observed", F.lit(False)).alias("observed"),
        F.count(F.lit(1)).over(every).cast("int").alias("f"),
        "t",
    )


def fit_vocabulary(merged: DataFrame) -> Vocabulary:
    """The vocabulary as model state: the driver keeps it beside the weights that belong to its tokens."""
    rows = vocabulary(merged).collect()
    tokens = tuple(r["token"] for r in sorted(rows, key=lambda r: r["token_index"]))
    return Vocabulary(tokens, rows[0]["t"] if rows else 0, frozenset(r["token"] for r in rows if r["observed"]))


def _vocab_array(vocab: Vocabulary) -> Column:
    return F.array(*[F.lit(t) for t in vocab.tokens]) if vocab.tokens else F.array().cast("array<string>")


def active_indices(tokens: str | Column, vocab: Vocabulary) -> Column:
    """Sorted active feature indices; tokens or positions outside the vocabulary activate nothing."""
    arr = F.col(tokens) if isinstance(tokens, str) else tokens
    f = vocab.size
    raw = F.transform(arr, lambda t, i: F.when(
        (i < F.lit(vocab.longest)) & (F.array_position(_vocab_array(vocab), t) > 0),
        i * F.lit(f) + F.array_position(_vocab_array(vocab), t).cast("int") - F.lit(1),
    ))
    return F.filter(raw, lambda x: x.isNotNull()).cast("array<int>")


def encode(merged: DataFrame, vocab: Vocabulary) -> DataFrame:
    """pa_id, outcome, length and active indices for each merged sequence (tokens kept)."""
    return merged.select(
        "pa_id",
        "outcome",
        F.size("tokens").cast("int").alias("length"),
        active_indices("tokens", vocab).alias("active"),
        "tokens",
    )


def drop_forbidden_features(encoded: DataFrame, positions: Sequence[int] = (1, 2)) -> DataFrame:
    """Drop rows with a flagged (``_1``) token at any of ``positions``."""
    cond = F.lit(False)
    for p in positions:
        cond = cond | F.coalesce(F.try_element_at("tokens", F.lit(p)).endswith("_1"), F.lit(False))
    return encoded.where(~cond)


def feature_grid(tokens: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Every position from 1 to the longest with every token of ``vocabulary``, in natural order.

    ``observed`` marks pairs that occur in ``positions_df`` (rows of position and token).
    """
    grid = tokens.withColumn("position", F.explode(F.sequence(F.lit(1), F.col("t"))))
    seen = positions_df.select("position", "token").distinct().withColumn("seen", F.lit(True))
    return grid.join(seen, ["position", "token"], "left").select(
        F.concat_ws("_", F.col("position").cast("string"), "token").alias("feature"),
        ((F.col("position") - 1) * F.col("f") + F.col("token_index")).cast("int").alias("feature_index"),
        "position",
        "token",
        F.coalesce("seen", F.lit(False)).alias("observed"),
    )


def decode(active: str | Column, vocab: Vocabulary) -> Column:
    """Tokens of the active indices, in index order, with positions removed."""
    arr = F.col(active) if isinstance(active, str) else active
    f = vocab.size
    return F.transform(arr, lambda a: F.element_at(_vocab_array(vocab), (a % F.lit(f)) + 1))


def token_major_tensor(active: str | Column, vocab: Vocabulary) -> Column:
    """F x T matrix of floats: x[f][t] = 1.0 exactly when index t * F + f is active."""
    f, t = vocab.size, vocab.longest

    def dense(active: pa.Array) -> pa.Array:
        index = active.flatten().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(active)), active.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        inside = (index >= 0) & (index < f * t)
        row, index = row[inside], index[inside]
        x = np.zeros((len(active), f, t), np.float32)
        x[row, index % f, index // f] = 1.0
        by_token = pa.ListArray.from_arrays(np.arange(0, x.size + 1, t, dtype=np.int32), x.ravel())
        return pa.ListArray.from_arrays(np.arange(0, len(by_token) + 1, f, dtype=np.int32), by_token)

    return F.arrow_udf(dense, "array<array<float>>")(active)


def spread_positions(tokens: str | Column, longest: int) -> Column:
    """Exactly ``longest`` slots: slot i holds the token at position i, NULL beyond the end."""
    arr = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda i: F.try_element_at(arr, i))


def collapse_flags(tokens: str | Column) -> Column:
    """Features ``<position>_<pitch type>``: each flagged and unflagged pair merged."""
    arr = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.transform(arr, lambda t, i: F.concat((i + 1).cast("string"), F.lit("_"), token_type(t)))


def at_most_one_per_position(active: str | Column, f: int) -> Column:
    """True when no two active indices fall in the same position."""
    arr = F.col(active) if isinstance(active, str) else active
    pos = F.transform(arr, lambda a: F.floor(a / F.lit(f)))
    return F.size(F.array_distinct(pos)) == F.size(arr)
