"""Mixing sources by temperature: small sources weigh more, as far as repetition allows.

A source's weight is its share of all tokens, raised to an exponent between 0 (all
sources equal) and 1 (as they come), and normalised. The exponent is found by bisection:
the weights should reach a wanted entropy, but no source may be repeated beyond a limit.
The weights are then realised under a token budget. A source gives every document once
for each whole pass, and for the rest of its budget those that come first in a random
permutation. Documents are dealt over blocks, so that each block follows the weights.

Everything is DataFrame work. Permutations come from hashes, so the documents themselves
are not shuffled: the last pass of each source ends at one hash value, which is found from
the token counts of small hash ranges.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchweave.llm.store import saved
from pitchweave.operators.joins import join_small

WORD = r"[^\x20\x09-\x0D]+"
# Tokens in one block of the mix, and in one hash range of a source.
BLOCK_TOKENS = 1 << 20
# Exponents tried at once, and how often the best interval is divided again.
POINTS, ROUNDS = 16, 6

ADDED = ["n_tokens", "weight", "epoch", "position", "block"]


def temperature(totals: DataFrame, *, entropy_share: float, max_repetition: float) -> float:
    """The largest exponent that reaches ``entropy_share`` of the greatest entropy, within the repetition limit.

    ``totals`` has one row per source with its ``share`` of all tokens. If the limit rules
    out the wanted entropy, the exponent is the smallest that keeps to the limit.
    """
    sources, least, most = totals.agg(F.count("*"), F.min("share"), F.max("share")).first()
    if sources < 2 or least == most:
        return 1.0
    # The most repeated source is the smallest: (most / least) ** (1 - exponent) passes.
    lowest = max(0.0, 1 - math.log(max_repetition) / math.log(most / least))
    low, high = lowest, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * k / POINTS for k in range(POINTS + 1)]
        sums = totals.agg(
            *[F.sum(F.pow("share", F.lit(a))) for a in tried],
            *[F.sum(F.pow("share", F.lit(a)) * F.log("share")) for a in tried],
        ).first()
        entropies = [math.log(s) - a * t / s for a, s, t in zip(tried, sums[: POINTS + 1], sums[POINTS + 1 :], strict=True)]
        enough = [k for k, e in enumerate(entropies) if e >= entropy_share * math.log(sources)]
        if not enough:
            return lowest
        if enough[-1] == POINTS:
            return tried[-1]
        low, high = tried[enough[-1]], tried[enough[-1] + 1]
    return low


def _uniform(*cols: Column) -> Column:
    """A number from 0 up to 1 that depends on the values alone."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def _last_pass(rows: DataFrame, plan: DataFrame, sources: int) -> DataFrame:
    """Per source the place in the permutation where its last, partial pass ends."""
    ranges = F.ceil(F.col("total") / BLOCK_TOKENS)
    placed = join_small(rows, plan.select("key", "total", "wanted"), "key", bound_rows=sources)
    placed = placed.withColumn("range", F.floor(F.col("place") * ranges))
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        placed.groupBy("key", "range", "wanted")
        .agg(F.sum("n_tokens").alias("held"))
        .withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)))
        .where("before < wanted AND before + held >= wanted")
        .select("key", "range", "before")
    )
    within = Window.partitionBy("key").orderBy("place", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    return (
        join_small(placed, ends, ["key", "range"], bound_rows=sources)
        .withColumn("before", F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .where("before < wanted")
        .groupBy("key")
        .agg(F.max("place").alias("cut"))
    )


def mix_sources(
    docs: DataFrame, *, entropy_share: float = 0.9, max_repetition: float = 2.0, budget: int | None = None
) -> DataFrame:
    """``docs`` as a training mix: a row for each time that a document is used.

    Adds ``n_tokens`` (words and one end), ``weight`` (its source's), ``epoch`` (from 0),
    ``position`` (from 0 up to 1; ordering by it gives the mix) and ``block``; columns of
    these names in ``docs`` are replaced. ``budget`` is the number of tokens wanted, which
    each source exceeds by less than one document. By default it is just large enough for
    every document to be used. A null source is a source of its own, a null text has no words.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))
    tokens = (F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)) + 1).cast("long")
    same = F.xxhash64("doc_id", "text")
    rows = saved(docs.select(key.alias("key"), tokens.alias("n_tokens"), _uniform(same, F.lit("last")).alias("place")), "mixing")
    totals = saved(rows.groupBy("key").agg(F.sum("n_tokens").alias("total")), "mixing")
    sources, everything, most = totals.agg(F.count("*"), F.sum("total"), F.max("total")).first()
    totals = totals.withColumn("share", F.col("total") / F.lit(float(everything or 1)))
    exponent = temperature(totals, entropy_share=entropy_share, max_repetition=max_repetition)

    # Passes relative to the largest source, which is repeated least.
    passes = F.pow(F.col("total") / F.lit(float(most or 1)), F.lit(exponent - 1))
    least = totals.agg(F.sum(passes * F.col("total"))).first()[0] or 1.0
    scale = F.lit(1.0 if budget is None else budget / least)
    plan = totals.withColumn("passes", F.round(passes * scale, 9))
    plan = plan.withColumn("whole", F.floor("passes")).withColumn("wanted", (F.col("passes") - F.col("whole")) * F.col("total"))
    plan = plan.withColumn("weight", F.col("passes") * F.col("total") / (F.lit(least) * scale))
    plan = plan.join(_last_pass(rows, plan, sources), "key", "left").select("key", "passes", "whole", "weight", "cut")
    plan = saved(plan, "mixing")

    kept = [c for c in docs.columns if c not in ADDED]
    used = docs.select(
        F.struct(*kept).alias("doc"), key.alias("key"), tokens.alias("n_tokens"), same.alias("same"), _uniform(same, F.lit("last")).alias("place")
    )
    used = join_small(used, plan, "key", bound_rows=sources)
    times = F.col("whole") + F.when(F.col("place") <= F.col("cut"), 1).otherwise(0)
    used = used.withColumn("epoch", F.explode(F.filter(F.sequence(F.lit(0), times.cast("int")), lambda e: e < times)))
    # The partial pass fills what the whole passes leave of the interval.
    partial = F.col("place") / F.col("cut") * (F.col("passes") - F.col("whole"))
    within = F.when(F.col("epoch") < F.col("whole"), _uniform(F.col("same"), F.col("epoch"))).otherwise(partial)
    position = F.least((F.col("epoch") + within) / F.col("passes"), F.lit(1 - 2**-53))
    blocks = max(1, math.ceil((budget or least) / BLOCK_TOKENS))
    return used.select(
        "doc.*", "n_tokens", "weight", "epoch", position.alias("position"), F.floor(position * blocks).alias("block")
    )
