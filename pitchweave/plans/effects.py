"""Jobs that ask what extending a plate appearance is worth, and how sure the answers are.

All start from the feed with each pitch key once and its per-PA facts. Only summaries that
stay small at any feed size (moves between a dozen counts, tables by cases of one player,
frequent patterns) reach the driver or all tasks.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchweave.config import DEFAULT, PA_KEY, StudyConfig
from pitchweave.functions.columns import is_out
from pitchweave.operators import cohort as cohort_ops
from pitchweave.operators.chains import absorb, count_moves
from pitchweave.operators.patterns import gapped_patterns
from pitchweave.operators.resampling import rate_intervals
from pitchweave.operators.shrinkage import RateDistribution, fit_rates
from pitchweave.plans import common
from pitchweave.plans.feed import single_pitcher_results
from pitchweave.sources.tables import table_of, write_version

EXTENDED = "extended_pa_length > 0"


def _facts(spark: SparkSession, data_dir: str, cfg: StudyConfig) -> DataFrame:
    return cohort_ops.pa_facts(common.pitches(spark, data_dir), cfg.out_events)


def count_values(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """What each ball-strike count is worth: the chance of an out and the pitches still to come.

    PAs are taken as a chain that moves from count to count with the shares observed at
    each; both figures follow from the chain, so a count seen seldom still profits from what
    is known about the counts after it.
    """
    moves = count_moves(common.pitches(spark, data_dir, columns=("balls", "strikes", "events")), cfg.out_events)
    schema = "balls int, strikes int, pitches long, out_probability double, expected_pitches double"
    return spark.createDataFrame(absorb(moves.collect()), schema)


def matched_extension_effect(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Out rates of extended and other two-strike PAs, compared like with like.

    A stratum holds PAs of one season and one pairing of hands whose first two-strike pitch
    came at the same number of balls. The row without a stratum covers all strata with both
    kinds; the others' rates are weighted there by the extended PAs they are compared with.
    """
    last = F.max(F.struct("pitch_number", "balls", "strikes", "events", "game_year", "p_throws", "stand"))
    first = F.min(F.when(F.col("strikes") == 2, F.struct("pitch_number", "balls")))
    pas = common.pitches(spark, data_dir).groupBy(*PA_KEY).agg(last.alias("_last"), first.alias("_first")).where("_first IS NOT NULL")
    extended = F.col("_last.pitch_number") - (F.col("_last.balls") + F.col("_last.strikes") + 1) > 0
    out = is_out("_last.events", cfg.out_events)
    strata = (
        pas.groupBy("_last.game_year", "_first.balls", "_last.p_throws", "_last.stand")
        .agg(
            F.count_if(extended).alias("extended"),
            F.count_if(~extended).alias("others"),
            F.avg(F.when(extended, out)).alias("extended_out_rate"),
            F.avg(F.when(~extended, out)).alias("other_out_rate"),
        )
    )
    both = strata.where("extended > 0 AND others > 0")
    weighted = lambda rate: F.try_divide(F.sum(F.col(rate) * F.col("extended")), F.sum("extended")).alias(rate)
    total = both.agg(
        *[F.lit(None).cast(t).alias(c) for c, t in strata.dtypes[:4]],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("extended", "others")],
        weighted("extended_out_rate"),
        weighted("other_out_rate"),
    )
    return strata.union(total).withColumn("difference", F.col("extended_out_rate") - F.col("other_out_rate"))


def _rated(source: str, keys: list[str]) -> Column:
    return F.struct(F.lit(source).alias("source"), F.concat_ws("_", *keys).alias("group_key"))


def out_rate_intervals(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """95% intervals for the out rates by extension length, by hands, by batter and by pitcher and season.

    PAs of one game are alike, so whole games are redrawn. ``source`` names the report and
    ``group_key`` its row.
    """
    pitches = common.pitches(spark, data_dir)
    facts = cohort_ops.pa_facts(pitches, cfg.out_events)
    every = F.array(_rated("out_rate_by_extension_length", ["extended_pa_length"]), _rated("handedness_extension_rates", ["p_throws", "stand"]))
    rated = F.when(F.expr(EXTENDED), F.array_append(every, _rated("batter_extension_profile", ["batter"]))).otherwise(every)
    pitcher = F.array(_rated("extension_rate_by_pitcher_season", ["pitcher", "game_year"]))
    seasons = single_pitcher_results(pitches, cfg).where("extended")
    cases = facts.select("game_pk", "outcome", F.inline(rated)).union(seasons.select("game_pk", "outcome", F.inline(pitcher)))
    games = common.raw_pitches(spark, data_dir).agg(F.count_distinct("game_pk")).first()[0]
    found = rate_intervals(cases, ["source", "group_key"], "game_pk", games, seed=cfg.seed)
    return found.select(
        "source", "group_key", F.col("cases").alias("pas"), F.col("clusters").alias("games"), F.col("rate").alias("out_rate"), "lower", "upper"
    )


def _beyond(players: DataFrame, column: str) -> dict[str, np.ndarray]:
    """Per role, how many players have more than 0, 1, 2, ... in ``column``; one player's PAs bound its length."""
    counts: dict[str, dict[int, int]] = {}
    for role, value, n in players.groupBy("role", column).count().collect():
        counts.setdefault(role, {})[value] = n
    out = {}
    for role, found in counts.items():
        exact = np.zeros(max(found) + 1, np.int64)
        exact[list(found)] = list(found.values())
        out[role] = exact[::-1].cumsum()[::-1][1:]
    return out


def _shrunken(fit: RateDistribution) -> Column:
    if math.isinf(fit.weight):
        return F.lit(fit.mean)
    return (F.col("outs") + F.lit(fit.a)) / (F.col("extended") + F.lit(fit.weight))


def shrunken_out_rates(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Fair out rates in extended PAs for every pitcher and batter.

    Each role's true rates are taken to follow a beta distribution, fitted to all its
    players and written to the table ``out_rate_distributions``. A player with few PAs is
    pulled towards its mean, one with many hardly at all.
    """
    roles = F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("player_id")) for r in ("pitcher", "batter")]))
    players = _facts(spark, data_dir, cfg).where(EXTENDED).select("outcome", roles.alias("_r")).groupBy("_r.role", "_r.player_id")
    players = players.agg(F.count(F.lit(1)).alias("extended"), F.sum("outcome").cast("long").alias("outs"))
    players = spark.read.parquet(write_version(players, table_of("extended_outs_by_player", data_dir)))
    tables = [_beyond(players.withColumn("others", F.col("extended") - F.col("outs")), c) for c in ("outs", "others", "extended")]
    fits = {role: fit_rates(*(t[role] for t in tables)) for role in tables[2]}
    written = [(role, fit.mean, fit.weight, fit.a if fit.mean else 0.0, fit.b if fit.mean < 1 else 0.0) for role, fit in fits.items()]
    fitted = spark.createDataFrame(written, "role string, mean double, weight double, a double, b double")
    write_version(fitted, table_of("out_rate_distributions", data_dir))
    rate = F.lit(None).cast("double")
    for role, fit in fits.items():
        rate = F.when(F.col("role") == role, _shrunken(fit)).otherwise(rate)
    return players.select("role", "player_id", "extended", "outs", (F.col("outs") / F.col("extended")).alias("out_rate"), rate.alias("shrunken_rate"))


def gapped_token_patterns(
    spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT, *, min_support: float = 0.01
) -> DataFrame:
    """Which tokens in which order recur in extended PAs, others in between allowed, and how often outs follow.

    One row per pattern of two tokens or more that ``min_support`` of all sequences hold.
    """
    sequences = common.merged(spark, data_dir, cfg).select("tokens", "outcome")
    sequences = spark.read.parquet(write_version(sequences, table_of("pattern_sequences", data_dir)))
    found = gapped_patterns(sequences, min_support=min_support)
    return found.select(
        F.array_join("pattern", " ").alias("pattern"),
        F.size("pattern").alias("length"),
        "pas",
        "outs",
        (F.col("outs") / F.col("pas")).alias("out_rate"),
    )


# A runner's out ends a PA before it is decided.
CUT_SHORT = r"^(caught_stealing|pickoff)"


def pa_survival_curve(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """How long PAs last by pitcher's hand: the product-limit estimate, which allows for those cut short.

    A PA cut short, by a runner's out or an unknown ending, tells only that it would have
    lasted at least that long. PAs are summed up by length first, so the running product is
    over a few rows for each hand.
    """
    cut = F.coalesce(F.col("last_event").rlike(CUT_SHORT), F.lit(True))
    lengths = _facts(spark, data_dir, cfg).groupBy("p_throws", F.col("last_pitch").alias("pitches")).agg(
        F.count_if(~cut).alias("ended"), F.count_if(cut).alias("cut_short")
    )
    hand = Window.partitionBy("p_throws").orderBy("pitches")
    at_risk = F.sum(F.col("ended") + F.col("cut_short")).over(hand.rowsBetween(0, Window.unboundedFollowing))
    curve = lengths.withColumn("at_risk", at_risk)
    lasts = F.product(1 - F.col("ended") / F.col("at_risk")).over(hand.rowsBetween(Window.unboundedPreceding, 0))
    return curve.select("p_throws", "pitches", "at_risk", "ended", "cut_short", lasts.alias("survival"))


def pa_history_features(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every PA with what its pitcher, its batter and the two together had done on earlier days.

    Written as the table ``pa_history_features``, to train a better outcome model on. PAs
    are summed up by day first, so a running sum has a row for each day a player played,
    never one for each PA.
    """
    facts = _facts(spark, data_dir, cfg).select(
        *PA_KEY, "game_date", "pitcher", "batter", F.expr(EXTENDED).alias("extended"), "outcome"
    )
    out = facts
    for name, players in (("pitcher", ["pitcher"]), ("batter", ["batter"]), ("pair", ["pitcher", "batter"])):
        sums = {
            f"{name}_pas": F.count(F.lit(1)),
            f"{name}_extended": F.count_if("extended"),
            f"{name}_extended_outs": F.count_if(F.col("extended") & (F.col("outcome") == 1)),
        }
        days = facts.groupBy(*players, "game_date").agg(*[v.alias(c) for c, v in sums.items()])
        earlier = Window.partitionBy(*players).orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
        before = days.select(*players, "game_date", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in sums])
        out = out.join(before, [*players, "game_date"])
    features = out.select(*facts.columns[:2], "game_date", "pitcher", "batter", "extended", "outcome", *out.columns[len(facts.columns) :])
    return spark.read.parquet(write_version(features, table_of("pa_history_features", data_dir)))
