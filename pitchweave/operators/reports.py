"""Scoring reports: confusion tables by sequence length and token mix by position.

All reports start from one scored table (label, prediction, tokens) and aggregate
it once per report; windows run only over aggregated rows, whose number is bounded
by the vocabulary and the longest sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchweave.config import CELL_TITLES
from pitchweave.functions.columns import safe_ratio, token_type
from pitchweave.operators.encoding import Vocabulary
from pitchweave.operators.ranking import numbered

CELLS = tuple(code for code, _ in CELL_TITLES)


def cell_of(label: str | Column = "label", prediction: str | Column = "prediction") -> Column:
    lab = F.col(label) if isinstance(label, str) else label
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    return (
        F.when((lab == 1) & (pred == 1), F.lit("TP"))
        .when((lab == 0) & (pred == 0), F.lit("TN"))
        .when((lab == 0) & (pred == 1), F.lit("FP"))
        .when((lab == 1) & (pred == 0), F.lit("FN"))
    )


def apply_threshold(score: str | Column, threshold: float = 0.5) -> Column:
    """1 when the score is strictly above the threshold."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def fixed_score(tokens: str | Column, common: Sequence[str] = ("FF", "SI")) -> Column:
    """Share of a sequence's tokens whose pitch type is not one of ``common``."""
    arr = F.col(tokens) if isinstance(tokens, str) else tokens
    other = F.size(F.filter(arr, lambda t: ~token_type(t).isin(list(common))))
    return (other / F.size(arr)).cast("double")


def count_cells(scored: DataFrame, *by: str) -> DataFrame:
    """tn, fp, fn and tp counts, grouped by ``by``."""
    return scored.groupBy(*by).agg(
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 0)).alias("tn"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("fn"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Exactly four rows (label, prediction, count), zeros included."""
    one = count_cells(scored)
    return one.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("label"), F.lit(0).alias("prediction"), F.col("tn").alias("count")),
                F.struct(F.lit(0).alias("label"), F.lit(1).alias("prediction"), F.col("fp").alias("count")),
                F.struct(F.lit(1).alias("label"), F.lit(0).alias("prediction"), F.col("fn").alias("count")),
                F.struct(F.lit(1).alias("label"), F.lit(1).alias("prediction"), F.col("tp").alias("count")),
            )
        ).alias("c")
    ).select("c.label", "c.prediction", "c.count")


def lengths_frame(spark: SparkSession, lo: int, hi: int) -> DataFrame:
    return spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("length"))


def confusion_by_length(scored: DataFrame, lo: int, hi: int) -> DataFrame:
    """A full 2 x 2 table for each length lo..hi, zeros where no row has that length."""
    counts = count_cells(scored, "length")
    lengths = lengths_frame(scored.sparkSession, lo, hi)
    # The counts have one row per distinct length, at most the longest sequence.
    joined = lengths.join(F.broadcast(counts), "length", "left")
    return joined.select(
        "length", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("tn", "fp", "fn", "tp")]
    )


def rates_by_length(by_length: DataFrame, digits: int = 4) -> DataFrame:
    """TPR, TNR, FPR and FNR per length, rounded half-to-even; NULL on a zero denominator."""

    def r(num: str, a: str, b: str) -> Column:
        return F.bround(safe_ratio(F.col(num), F.col(a) + F.col(b)), digits)

    return by_length.select(
        "length",
        r("tp", "tp", "fn").alias("tpr"),
        r("tn", "tn", "fp").alias("tnr"),
        r("fp", "tn", "fp").alias("fpr"),
        r("fn", "tp", "fn").alias("fnr"),
    )


def cumulative_confusion(by_length: DataFrame) -> DataFrame:
    """Running totals of the cells in length order (a window over at most a few dozen rows)."""
    w = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_length.select("length", *[F.sum(c).over(w).cast("long").alias(c) for c in ("tn", "fp", "fn", "tp")])


def count_and_rate(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count of each non-null value of ``col`` within ``by`` and its share of the non-null rows.

    The share's window runs over the aggregated (by, value) rows only.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("rate", F.col("count") / F.sum("count").over(Window.partitionBy(*by)))


def position_rates(scored: DataFrame) -> DataFrame:
    """Token mix per cell and position; rate divides by the cell's PAs reaching that position."""
    pos = scored.select("cell", F.posexplode("tokens").alias("_pos", "token")).select(
        "cell", (F.col("_pos") + 1).cast("int").alias("position"), "token"
    )
    return count_and_rate(pos, "token", ("cell", "position"))


def ranked_rates(rates: DataFrame, vocab: Vocabulary, rank_position: int = 3) -> DataFrame:
    """Every cell x token x position 1..T with count and rate, zero-filled, and each token's rank.

    Within a cell, tokens rank by rate at ``rank_position`` descending, then by the
    lowest position where the token occurs in that cell (never-occurring last), then
    by token. The grid and the rates are both bounded by 4 * F * T rows.
    """
    spark = rates.sparkSession
    grid = (
        vocab.frame(spark)
        .select("token")
        .withColumn("cell", F.explode(F.array(*[F.lit(c) for c in CELLS])))
        .withColumn("position", F.explode(F.sequence(F.lit(1), F.lit(max(vocab.longest, 1)))))
        .where(F.col("position") <= F.lit(vocab.longest))
    )
    full = grid.join(F.broadcast(rates), ["cell", "token", "position"], "left").select(
        "cell",
        "token",
        "position",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("rate", F.lit(0.0)).cast("double").alias("rate"),
    )
    keys = full.groupBy("cell", "token").agg(
        F.max(F.when(F.col("position") == rank_position, F.col("rate"))).alias("_key_rate"),
        F.min(F.when(F.col("count") > 0, F.col("position"))).alias("_first"),
    )
    w = Window.partitionBy("cell").orderBy(
        F.desc_nulls_last(F.coalesce("_key_rate", F.lit(0.0))), F.asc_nulls_last("_first"), F.asc("token")
    )
    ranks = keys.withColumn("rank", F.row_number().over(w).cast("int")).select("cell", "token", "rank")
    return full.join(ranks, ["cell", "token"]).select("cell", "token", "position", "rank", "count", "rate")


def sequence_counts(scored: DataFrame, cells: Sequence[str] = ("TP", "TN"), prefix_tokens: int = 3) -> DataFrame:
    """Count of each whole sequence per cell, ranked by count then by sequence text.

    Ranking uses buckets of (count, first tokens) so that no cell's sequences are
    sorted inside one task.
    """
    seqs = scored.where(F.col("cell").isin(list(cells))).select(
        "cell", F.array_join("tokens", " ").alias("sequence")
    )
    counts = seqs.groupBy("cell", "sequence").agg(F.count(F.lit(1)).alias("count"))
    counts = counts.withColumn(
        "_prefix", F.substring_index(F.col("sequence"), " ", prefix_tokens)
    ).withColumn("_neg", -F.col("count"))
    ranked = numbered(
        counts,
        ["cell"],
        [F.col("_neg").asc(), F.col("_prefix").asc()],
        [F.col("sequence").asc()],
        out="rank",
        bucket_cols=("_neg", "_prefix"),
    )
    return ranked.select("cell", "sequence", "count", F.col("rank").cast("int").alias("rank"))


def rate_text(rate: str | Column) -> Column:
    """A number as text with up to 15 significant digits and no trailing zeros; zero is ``0``."""
    r = F.col(rate) if isinstance(rate, str) else rate
    txt = F.format_string("%.15g", r)
    txt = F.regexp_replace(txt, r"(\.[0-9]*?)0+(e|$)", "$1$2")
    txt = F.regexp_replace(txt, r"\.(e|$)", "$1")
    return F.when(r == 0, F.lit("0")).otherwise(txt)
