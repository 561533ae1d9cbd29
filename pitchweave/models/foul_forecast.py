"""Will a two-strike pitch be fouled off? Forecasts for each season from the seasons before it.

A case is a two-strike pitch, described by a few traits of fixed levels: the count, the
hands, the pitch, its place and speed, the fouls so far and how the two players did in
earlier seasons. Cases with equal traits share a cell, and there is a fixed number of
cells, so Spark reduces any number of pitches to counts of bounded size. A logistic
regression on whole counts is fitted to those in seconds and gives the same weights on
every run, however the pitches are partitioned. Scoring is a Spark expression.
"""

from __future__ import annotations

from math import prod

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchweave.config import PA_KEY, PITCH_KEY
from pitchweave.functions.columns import extending_flag
from pitchweave.operators.joins import distinct_bound, join_small
from pitchweave.sources.tables import saved

COLUMNS = ("game_year", "pitcher", "batter", "balls", "strikes", "p_throws", "stand", "pitch_type", "zone", "release_speed", "description")

# Pitch types by how they move; all others, NULL included, are a group of their own.
PITCH_GROUPS = (("FF",), ("SI", "FT"), ("FC",), ("SL", "ST", "SV"), ("CU", "KC", "CS"), ("CH", "FS", "FO"))
SPEEDS = (80.0, 86.0, 91.0, 95.0)
# A player's share of fouls counts as unusual if it is so far from everyone's, as a ratio.
UNUSUAL = 0.08
# Pitches at everyone's rate that are added to each player's own before they are compared.
PRIOR_PITCHES = 100

# Each trait with its number of levels.
LEVELS = {"balls": 4, "hands": 3, "kind": 7, "place": 15, "speed": 6, "fouls": 4, "of_pitcher": 3, "of_batter": 3}
CELLS = prod(LEVELS.values())
# Weight of the penalty on each coefficient, in cases.
RIDGE = 20.0
STEPS = 12


def _level(conditions: list[Column], other: int) -> Column:
    """The number of the first true condition, or ``other``."""
    out = F.lit(other)
    for i, cond in reversed(list(enumerate(conditions))):
        out = F.when(cond, F.lit(i)).otherwise(out)
    return out


def _earlier_seasons(cases: DataFrame, player: str) -> DataFrame:
    """For each player and season, whether earlier seasons show fewer (0), usual (1) or more (2) fouls than everyone's."""
    count = lambda *keys: cases.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("fouled").alias("k"))
    before = lambda w: w.orderBy("game_year").rowsBetween(Window.unboundedPreceding, -1)
    # One row a season: small enough for one window.
    every = before(Window.partitionBy(F.lit(0)))
    share = count("game_year").select("game_year", (F.sum("k").over(every) / F.sum("n").over(every)).alias("share"))
    own = before(Window.partitionBy(player))
    rates = count(player, "game_year").withColumn("n", F.sum("n").over(own)).withColumn("k", F.sum("k").over(own))
    ratio = (F.try_divide("k", "share") + PRIOR_PITCHES) / (F.col("n") + PRIOR_PITCHES)
    level = F.when(ratio < 1 - UNUSUAL, 0).when(ratio > 1 + UNUSUAL, 2).otherwise(1)
    return rates.join(F.broadcast(share), "game_year").select(player, "game_year", level.alias(f"of_{player}"))


def two_strike_cases(pitches: DataFrame) -> DataFrame:
    """Key, ``game_year``, ``fouled`` and the level of every trait of each two-strike pitch.

    ``pitches`` holds each pitch once. No trait looks at the pitch's own description or at
    later pitches. Missing values have a level of their own or count as usual.
    """
    earlier = Window.partitionBy(*PA_KEY).orderBy("pitch_number").rowsBetween(Window.unboundedPreceding, -1)
    fouls = F.coalesce(F.sum(extending_flag()).over(earlier), F.lit(0))
    kinds = [F.coalesce(F.col("pitch_type").isin(list(g)), F.lit(False)) for g in PITCH_GROUPS]
    speed = F.when(F.isnan("release_speed"), None).otherwise(F.col("release_speed"))
    traits = {
        "balls": F.coalesce(F.least(F.greatest("balls", F.lit(0)), F.lit(3)), F.lit(0)),
        "hands": _level([F.col("p_throws") == F.col("stand"), F.col("p_throws") != F.col("stand")], 2),
        "kind": _level(kinds, len(kinds)),
        "place": F.when(F.col("zone").between(1, 14), F.col("zone")).otherwise(0),
        "speed": _level([speed.isNull(), *(speed < s for s in SPEEDS)], len(SPEEDS) + 1),
        "fouls": F.least(fouls, F.lit(3)),
    }
    # Stored, as the players' seasons and their bounds are counted from them as well.
    cases = pitches.select(
        *PITCH_KEY, "game_year", "pitcher", "batter", "strikes",
        extending_flag().alias("fouled"), *(c.cast("int").alias(name) for name, c in traits.items()),
    ).where("strikes = 2")
    out = cases = saved(cases.drop("strikes"), "two-strike-cases")
    for player in ("pitcher", "batter"):
        seasons = _earlier_seasons(cases, player)
        out = join_small(out, seasons, [player, "game_year"], "left", bound_rows=distinct_bound(cases, [player, "game_year"]))
    usual = [F.coalesce(f"of_{p}", F.lit(1)).alias(f"of_{p}") for p in ("pitcher", "batter")]
    return out.select(*PITCH_KEY, "game_year", "fouled", *traits, *usual)


def _cell() -> Column:
    out = F.lit(0)
    for name, n in LEVELS.items():
        out = out * n + F.col(name)
    return out


def _design(cells: np.ndarray) -> np.ndarray:
    """A constant and one 0/1 column for each level of each trait."""
    levels = np.unravel_index(cells, tuple(LEVELS.values()))
    return np.hstack([np.ones((len(cells), 1)), *(np.eye(n)[x] for x, n in zip(levels, LEVELS.values(), strict=True))])


def fit_counts(n: np.ndarray, fouled: np.ndarray) -> np.ndarray:
    """Constant and weights of all levels, from each cell's cases and fouls, by Newton's method."""
    cells = np.flatnonzero(n)
    x, n, fouled = _design(cells), n[cells].astype(float), fouled[cells]
    penalty = np.full(x.shape[1], RIDGE)
    penalty[0] = 1e-6
    share = (fouled.sum() + 0.5) / (n.sum() + 1)
    w = np.zeros(x.shape[1])
    w[0] = np.log(share / (1 - share))
    for _ in range(STEPS):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (fouled - n * p) - penalty * np.r_[0, w[1:]]
        w += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
    return np.round(w, 9)


def season_models(cases: DataFrame) -> DataFrame:
    """For every season but the first: ``train_cases``, their ``share`` of fouls and the model's ``weights``.

    At most ``CELLS`` counts a season reach the Spark driver, one season at a time.
    """
    spark = cases.sparkSession
    counts = cases.groupBy("game_year", _cell().alias("cell")).agg(F.count(F.lit(1)).alias("n"), F.sum("fouled").alias("k")).checkpoint()
    seasons = sorted(r[0] for r in counts.select("game_year").where("game_year IS NOT NULL").distinct().collect())
    n, k, models = np.zeros(CELLS, np.int64), np.zeros(CELLS, np.int64), []
    for last, season in zip(seasons, seasons[1:]):
        found = counts.where(F.col("game_year") == last).select("cell", "n", "k").toArrow()
        cells = found["cell"].to_numpy()
        n[cells] += found["n"].to_numpy()
        k[cells] += found["k"].to_numpy()
        models.append((season, int(n.sum()), float(k.sum() / n.sum()), fit_counts(n, k).tolist()))
    return spark.createDataFrame(models, "game_year int, train_cases long, share double, weights array<double>")


def forecast(cases: DataFrame, models: DataFrame) -> DataFrame:
    """Every case of a season with a model, with its ``score``: the chance that the pitch is fouled off."""
    log_odds, first = F.col("weights")[0], 1
    for name, n in LEVELS.items():
        log_odds, first = log_odds + F.col("weights")[F.col(name) + first], first + n
    scored = cases.join(F.broadcast(models), "game_year")
    return scored.select(*PITCH_KEY, "game_year", "fouled", "train_cases", (1 / (1 + F.exp(-log_odds))).alias("score"), "share")


def season_losses(scored: DataFrame) -> DataFrame:
    """Mean log loss of each season's forecasts, beside that of always forecasting the earlier share of fouls."""
    loss = lambda p: F.avg(-F.ln(F.greatest(F.when(F.col("fouled") == 1, F.col(p)).otherwise(1 - F.col(p)), F.lit(1e-15))))
    return scored.groupBy("game_year", "train_cases").agg(
        F.count(F.lit(1)).alias("cases"), loss("score").alias("log_loss"), loss("share").alias("constant_log_loss")
    )
