"""Intervals for rates whose cases come in clusters, such as plate appearances of one game.

Whole clusters are redrawn with replacement. Clusters with equal numbers of cases and
successes are alike, so a group is first summed up as how many clusters have which numbers.
That table stays small however many clusters there are; one draw from a multinomial
distribution over it equals a redraw of all clusters.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def redrawn_interval(
    cases: np.ndarray, successes: np.ndarray, clusters: np.ndarray, total: int, draws: int, share: float, seed: list[int]
) -> tuple[float, float]:
    """The middle ``share`` of the rates found when ``total`` clusters are redrawn ``draws`` times.

    ``clusters`` clusters have the ``cases`` and ``successes`` beside them; the others have no
    case. Redraws without a case don't count.
    """
    order = np.lexsort((successes, cases))
    cases, successes, clusters = cases[order], successes[order], clusters[order]
    chances = np.append(clusters, total - clusters.sum()) / total
    drawn = np.random.default_rng(seed).multinomial(total, chances, size=draws)[:, :-1]
    drawn_cases = drawn @ cases
    some = drawn_cases > 0
    if not some.any():
        return (successes.sum() / cases.sum(),) * 2
    rates = (drawn @ successes)[some] / drawn_cases[some]
    low, high = np.quantile(rates, [(1 - share) / 2, (1 + share) / 2])
    return float(low), float(high)


def rate_intervals(
    outcomes: DataFrame, keys: list[str], cluster: str, total: int, *, share: float = 0.95, draws: int = 2000, seed: int = 333
) -> DataFrame:
    """Per group of ``keys`` (strings): ``cases``, ``clusters``, ``rate``, ``lower`` and ``upper``.

    ``outcomes`` has one row per case with its ``cluster`` and an ``outcome`` of 0 or 1;
    ``total`` is the number of clusters, those without a case included. Random numbers
    depend on the seed and the group's keys alone, so a rerun gives the same intervals.
    """
    alike = (
        outcomes.groupBy(*keys, cluster)
        .agg(F.count(F.lit(1)).alias("cases"), F.sum("outcome").cast("long").alias("successes"))
        .groupBy(*keys, "cases", "successes")
        .agg(F.count(F.lit(1)).alias("clusters"))
    )
    # A cluster has few cases, so few pairs of numbers occur in a group.
    numbers = F.collect_list(F.struct("cases", "successes", "clusters"))
    groups = alike.groupBy(*keys).agg(numbers.alias("_n")).select(*keys, *[F.col(f"_n.{c}") for c in ("cases", "successes", "clusters")])

    def redraw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.itertuples(index=False):
                names = row[: len(keys)]
                cases, successes, clusters = (np.asarray(x, np.int64) for x in row[len(keys) :])
                own = [seed, zlib.crc32("\0".join(names).encode())]
                n = int(cases @ clusters)
                interval = redrawn_interval(cases, successes, clusters, total, draws, share, own)
                rows.append((*names, n, int(clusters.sum()), int(successes @ clusters) / n, *interval))
            yield pd.DataFrame(rows, columns=[*keys, "cases", "clusters", "rate", "lower", "upper"])

    schema = ", ".join(f"{k} string" for k in keys) + ", cases long, clusters long, rate double, lower double, upper double"
    return groups.mapInPandas(redraw, schema)
