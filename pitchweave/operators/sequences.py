"""Token sequences of plate appearances.

A PA becomes one row per (PA, batter) holding its tokens in pitch order. A batter
change mid-PA gives two rows; ``merge_by_pa`` joins them in ascending batter order
into one sequence per PA, the unit that is encoded. Groupings keep
``(game_pk, at_bat_number)`` among their keys so they run in the partitioning the
cohort already has: no extra shuffle. Arrays are sorted explicitly because
``collect_list`` promises no order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchweave.config import BLOCKED_TYPES, STUDY_PA_KEY
from pitchweave.functions.columns import token, token_type

SEQUENCE_COLUMNS = ("pa_id", "batter", "pitcher", "pitches", "tokens", "outcome")


def build_sequences(cohort: DataFrame) -> DataFrame:
    """One row per (PA, batter): tokens in pitch_number order and their count.

    Keeps ``game_pk``, ``at_bat_number`` and ``game_year`` for later steps.
    """
    df = cohort.withColumn("_token", token())
    grouped = df.groupBy(*STUDY_PA_KEY, "pa_id", "pitcher", "batter", "outcome").agg(
        F.sort_array(F.collect_list(F.struct("pitch_number", "_token"))).alias("_pitches"),
        F.count(F.lit(1)).alias("pitches"),
        F.max("game_year").alias("game_year"),
    )
    return grouped.select(
        "pa_id",
        "batter",
        "pitcher",
        "pitches",
        F.transform("_pitches", lambda p: p["_token"]).alias("tokens"),
        "outcome",
        "game_pk",
        "at_bat_number",
        "game_year",
    )


def blocked_types_in(tokens: str | Column, blocked: Sequence[str] = BLOCKED_TYPES) -> Column:
    """Distinct blocked pitch types among the tokens, sorted ascending."""
    arr = F.col(tokens) if isinstance(tokens, str) else tokens
    types = F.transform(arr, lambda t: token_type(t))
    return F.array_sort(F.array_distinct(F.filter(types, lambda t: t.isin(list(blocked)))))


def has_blocked(tokens: str | Column, blocked: Sequence[str] = BLOCKED_TYPES) -> Column:
    arr = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.exists(arr, lambda t: token_type(t).isin(list(blocked)))


def drop_blocked_sequences(seqs: DataFrame, blocked: Sequence[str] = BLOCKED_TYPES) -> DataFrame:
    """Drop (PA, batter) rows holding any token of a blocked type.

    A missing type, written ``NA``, is not blocked. When no row is blocked every row
    is kept.
    """
    return seqs.where(~has_blocked("tokens", blocked))


def merge_by_pa(seqs: DataFrame) -> DataFrame:
    """One row per pa_id: the rows' tokens joined in ascending batter order.

    Columns: ``pa_id``, ``outcome``, ``batters``, ``tokens``, ``pitches``, ``pitcher``
    and the PA key columns.
    """
    g = seqs.groupBy("game_pk", "at_bat_number", "pa_id").agg(
        F.sort_array(F.collect_list(F.struct("batter", "tokens"))).alias("_parts"),
        F.max("outcome").alias("outcome"),
        F.max("pitcher").alias("pitcher"),
        F.max("game_year").alias("game_year"),
    )
    return g.select(
        "pa_id",
        "outcome",
        F.transform("_parts", lambda p: p["batter"]).alias("batters"),
        F.flatten(F.transform("_parts", lambda p: p["tokens"])).alias("tokens"),
        "pitcher",
        "game_pk",
        "at_bat_number",
        "game_year",
    ).withColumn("pitches", F.size("tokens").cast("long"))


def explode_positions(merged: DataFrame) -> DataFrame:
    """One row per pa_id and 1-based position with its token and feature ``<pos>_<token>``."""
    return merged.select("pa_id", "outcome", F.posexplode("tokens").alias("_pos", "token")).select(
        "pa_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "token",
        F.concat((F.col("_pos") + 1).cast("string"), F.lit("_"), F.col("token")).alias("feature"),
        "outcome",
    )


def early_extending(tokens: str | Column, positions: Sequence[int] = (1, 2)) -> Column:
    """Lowest of ``positions`` holding a flagged token (ending ``_1``), NULL when none."""
    arr = F.col(tokens) if isinstance(tokens, str) else tokens
    expr = F.lit(None).cast("int")
    for p in sorted(positions, reverse=True):
        tok = F.try_element_at(arr, F.lit(p))
        expr = F.when(tok.endswith("_1"), F.lit(p)).otherwise(expr)
    return expr


def transitions(merged: DataFrame) -> DataFrame:
    """Counts of (outcome, token, next token) over consecutive positions, with shares.

    The share divides by all transitions from that token under that outcome; the
    window runs over the aggregated triples, not over pitches.
    """
    pairs = merged.select(
        "outcome",
        F.explode(
            F.arrays_zip(
                F.slice("tokens", 1, F.greatest(F.size("tokens") - 1, F.lit(0))).alias("token"),
                F.slice("tokens", 2, F.greatest(F.size("tokens") - 1, F.lit(0))).alias("next_token"),
            )
        ).alias("_p"),
    ).select("outcome", F.col("_p.token").alias("token"), F.col("_p.next_token").alias("next_token"))
    counts = pairs.groupBy("outcome", "token", "next_token").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("outcome", "token")
    return counts.withColumn("share", F.col("count") / F.sum("count").over(w))


def ngram_outcomes(merged: DataFrame, n: int = 3) -> DataFrame:
    """Every run of ``n`` consecutive tokens and how the PAs holding it end.

    ``pattern`` joins the tokens with spaces; ``pas`` counts PAs holding it at least
    once, ``occurrences`` every place it occurs, ``outs`` and ``out_rate`` the PAs among
    them that end in an out. Sequences shorter than ``n`` hold no pattern. The per-PA
    step groups inside the PA partitioning; the per-pattern step is an aggregate
    combined map-side, so a very common pattern is never gathered row by row.
    """
    starts = F.when(F.size("tokens") >= n, F.sequence(F.lit(1), F.size("tokens") - n + 1)).otherwise(
        F.array().cast("array<int>")
    )
    grams = merged.select(
        "game_pk",
        "at_bat_number",
        "pa_id",
        "outcome",
        F.explode(F.transform(starts, lambda i: F.array_join(F.slice("tokens", i, n), " "))).alias("pattern"),
    )
    per_pa = grams.groupBy("game_pk", "at_bat_number", "pa_id", "pattern").agg(
        F.count(F.lit(1)).alias("_k"), F.max("outcome").alias("_out")
    )
    return per_pa.groupBy("pattern").agg(
        F.count(F.lit(1)).alias("pas"),
        F.sum("_k").cast("long").alias("occurrences"),
        F.sum("_out").cast("long").alias("outs"),
        F.avg("_out").alias("out_rate"),
    )
