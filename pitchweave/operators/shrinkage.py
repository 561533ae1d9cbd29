"""Fair rates for players with few cases, by a beta distribution fitted to all players.

The likelihood of the distribution depends on three tables only: how many players have more
than ``i`` outs, more than ``i`` other results and more than ``i`` cases. Their length is the
largest number of cases of one player, however many players there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Range of a + b that is searched, in powers of e, and its steps.
WEIGHTS = np.linspace(math.log(1e-6), math.log(1e9), 400)


@dataclass(frozen=True)
class RateDistribution:
    """Beta distribution of players' true rates with mean ``mean`` and weight a + b.

    An infinite weight means that players don't differ; at weight 0 each has its own rate.
    """

    mean: float
    weight: float

    @property
    def a(self) -> float:
        return self.mean * self.weight

    @property
    def b(self) -> float:
        return (1 - self.mean) * self.weight


class _Likelihood:
    """Log-likelihood of mean and weight, counted from that of players who don't differ at all."""

    def __init__(self, outs: np.ndarray, others: np.ndarray, cases: np.ndarray) -> None:
        self.tables = [np.asarray(t, float) for t in (outs, others, cases)]
        self.steps = [np.arange(len(t)) for t in self.tables]
        self.totals = [t.sum() for t in self.tables]
        self.common = float(self.totals[0] / self.totals[2])

    def _slope(self, mean: float, weight: float) -> float:
        (a, b, _), (i, j, _) = self.tables, self.steps
        return float((a / (mean + i / weight)).sum() - (b / (1 - mean + j / weight)).sum())

    def mean(self, weight: float) -> float:
        """The likeliest mean for this weight: the likelihood is concave in it."""
        low, high = 0.0, 1.0
        for _ in range(80):
            middle = (low + high) / 2
            low, high = (middle, high) if self._slope(middle, weight) > 0 else (low, middle)
        return (low + high) / 2

    def gain(self, weight: float) -> float:
        m = self.mean(weight)
        (a, b, n), (i, j, k) = self.tables, self.steps
        own = self.totals[0] * math.log(m / self.common) + self.totals[1] * math.log((1 - m) / (1 - self.common))
        spread = a @ np.log1p(i / (m * weight)) + b @ np.log1p(j / ((1 - m) * weight)) - n @ np.log1p(k / weight)
        return float(own + spread)

    def differs(self) -> bool:
        """Whether players who differ a little are likelier than players who don't."""
        (a, b, n), (i, j, k) = self.tables, self.steps
        return float(a @ i / self.common + b @ j / (1 - self.common) - n @ k) > 0

    def rises(self, weight: float) -> bool:
        """Whether more weight would be likelier still."""
        m = self.mean(weight)
        (a, b, n), (i, j, k) = self.tables, self.steps
        return float(-(a * i / (m * weight + i)).sum() - (b * j / ((1 - m) * weight + j)).sum() + (n * k / (weight + k)).sum()) > 0


def fit_rates(outs: np.ndarray, others: np.ndarray, cases: np.ndarray) -> RateDistribution:
    """The likeliest distribution; entry ``i`` of each table counts the players with more than ``i``.

    Of equally likely ones, that with the greatest weight.
    """
    if not outs.sum() or not others.sum():
        return RateDistribution(float(outs.sum() > 0), math.inf)
    likelihood = _Likelihood(outs, others, cases)
    gains = np.array([likelihood.gain(math.exp(w)) for w in WEIGHTS])
    best = int(len(gains) - 1 - gains[::-1].argmax())
    if best == len(WEIGHTS) - 1 or (gains[best] < 1e-7 and not likelihood.differs()):
        return RateDistribution(likelihood.common, math.inf)
    if best == 0:
        return RateDistribution(likelihood.common, 0.0)
    low, high = WEIGHTS[best - 1], WEIGHTS[best + 1]
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if likelihood.rises(math.exp(middle)) else (low, middle)
    weight = math.exp((low + high) / 2)
    return RateDistribution(likelihood.mean(weight), weight)
