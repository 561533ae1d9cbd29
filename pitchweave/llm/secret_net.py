"""A small character-level convolutional network in NumPy that tells secrets from other strings.

It sees a candidate's first and last characters and the text around it. One convolution,
the maximum over all places and a logistic output are trained with Adam. Scores are
calibrated on held-out examples, and the threshold is the highest one that still finds
the wanted share of held-out secrets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pitchweave.llm.calibration import calibrated, probabilities

BEFORE, HEAD, TAIL, AFTER = 24, 24, 12, 8
LENGTH = BEFORE + HEAD + TAIL + AFTER
WIDTH, DEPTH, FILTERS = 5, 8, 32

# Character classes: each small letter, then these groups, then everything else.
_GROUPS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n", "=", ":", "\"'", "-_", "./+", "@", "<>(){}[]"]
_CLASSES = np.full(128, 27 + len(_GROUPS), np.uint8)
_CLASSES[97:123] = np.arange(1, 27)
for _k, _group in enumerate(_GROUPS):
    _CLASSES[[ord(c) for c in _group]] = 27 + _k
CODES = 28 + len(_GROUPS)


def window(text: str, start: int, end: int) -> bytes:
    """``LENGTH`` character classes of a candidate and its surroundings; 0 where there is no text."""
    head = min(end, start + HEAD)
    parts = (
        (text[max(0, start - BEFORE) : start], BEFORE, True, 0),
        (text[start:head], HEAD, False, CODES),
        (text[max(head, end - TAIL) : end], TAIL, True, CODES),
        (text[end : end + AFTER], AFTER, False, 0),
    )
    out = np.zeros(LENGTH, np.uint8)
    at = 0
    for part, room, right, shift in parts:
        codes = _CLASSES[np.frombuffer(part.encode("ascii", "replace"), np.uint8)] + np.uint8(shift)
        begin = at + room - len(codes) if right else at
        out[begin : begin + len(codes)] = codes
        at += room
    return out.tobytes()


@dataclass
class SecretNet:
    """Weights, calibration of the logits and threshold."""

    table: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    calibration: np.ndarray
    threshold: float = 0.5

    def _forward(self, x: np.ndarray) -> tuple:
        seen = self.table[x]
        cols = np.lib.stride_tricks.sliding_window_view(seen, WIDTH, axis=1).transpose(0, 1, 3, 2)
        cols = cols.reshape(len(x), LENGTH - WIDTH + 1, WIDTH * DEPTH)
        z = cols @ self.filters + self.bias
        best = z.argmax(1)
        top = np.take_along_axis(z, best[:, None], 1)[:, 0]
        return cols, best, np.maximum(top, 0)

    def logits(self, x: np.ndarray) -> np.ndarray:
        parts = [self._forward(x[i : i + 512])[2] @ self.out[:-1] + self.out[-1] for i in range(0, len(x), 512)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability that each candidate is a secret."""
        return probabilities(self.logits(x)[:, None], self.calibration)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        cols, best, top = self._forward(x)
        error = (1 / (1 + np.exp(-(top @ self.out[:-1] + self.out[-1]))) - y) / len(x)
        back = error[:, None] * self.out[:-1] * (top > 0)
        at = np.take_along_axis(cols, best[:, :, None], 1)
        filters = np.einsum("nf,nfd->df", back, at)
        codes = x[np.arange(len(x))[:, None, None], best[:, :, None] + np.arange(WIDTH)]
        table = np.zeros_like(self.table)
        np.add.at(table, codes, back[:, :, None, None] * self.filters.T.reshape(1, FILTERS, WIDTH, DEPTH))
        return [table, filters, back.sum(0), np.append(top.T @ error, error.sum())]


def train(x: np.ndarray, y: np.ndarray, *, recall: float, steps: int = 800, seed: int = 7) -> SecretNet:
    """Fit on four fifths of the labelled windows; calibrate and set the threshold on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    x, y = x[order].copy(), y[order].astype(float)
    held = np.arange(len(x)) % 5 == 0
    # Half of those trained on lose the text before them, so that the string itself must tell.
    x[~held & (rng.random(len(x)) < 0.5), :BEFORE] = 0
    net = SecretNet(
        rng.normal(0, 0.5, (2 * CODES, DEPTH)),
        rng.normal(0, (WIDTH * DEPTH) ** -0.5, (WIDTH * DEPTH, FILTERS)),
        np.zeros(FILTERS),
        np.append(rng.normal(0, FILTERS**-0.5, FILTERS), 0),
        np.array([1.0, 0.0]),
    )
    weights = [net.table, net.filters, net.bias, net.out]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    fit = np.flatnonzero(~held)
    for step in range(1, steps + 1):
        rows = rng.choice(fit, 128)
        for w, g, m, v in zip(weights, net.gradients(x[rows], y[rows]), first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net.calibration = calibrated(net.logits(x[held])[:, None], y[held])
    found = np.sort(net.scores(x[held])[y[held] > 0])
    if len(found):
        # Two standard errors below the allowed misses, so that new secrets meet the recall, too.
        misses = (1 - recall) * len(found)
        net.threshold = float(found[int(max(0, misses - 2 * np.sqrt(misses * recall)))])
    return net
