"""Counts as states of a Markov chain: what happens after a pitch at each ball-strike count."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchweave.config import OUT_EVENTS, PA_KEY
from pitchweave.functions.columns import is_out


def count_moves(pitches: DataFrame, out_events=OUT_EVENTS) -> DataFrame:
    """How often a PA goes from one count to the next: ``balls``, ``strikes``, ``next`` and ``moves``.

    ``next`` is the count of the PA's next pitch (``balls`` and ``strikes``), NULL after its
    last pitch; ``out`` then tells whether the PA ended in an out. The window runs within
    one PA, and only the few distinct moves are shuffled.
    """
    following = F.lead(F.struct("balls", "strikes")).over(Window.partitionBy(*PA_KEY).orderBy("pitch_number"))
    moves = pitches.select("balls", "strikes", following.alias("next"), "events")
    out = F.when(F.col("next").isNull(), is_out("events", out_events))
    return moves.groupBy("balls", "strikes", "next", out.alias("out")).agg(F.count(F.lit(1)).alias("moves"))


def absorb(moves: list) -> list[tuple[int, int, int, float, float]]:
    """Count, pitches there, chance to end in an out and expected pitches to come, for each count.

    ``moves`` are the rows of ``count_moves``. There are a dozen counts, so this is a linear
    system of that size. From each count some PA went on to its end, so it has one solution.
    """
    counts = sorted({(m["balls"], m["strikes"]) for m in moves})
    place = {c: k for k, c in enumerate(counts)}
    to, out = np.zeros((len(counts), len(counts))), np.zeros(len(counts))
    pitches = np.zeros(len(counts), np.int64)
    for m in moves:
        k = place[m["balls"], m["strikes"]]
        pitches[k] += m["moves"]
        if m["next"]:
            to[k, place[m["next"]["balls"], m["next"]["strikes"]]] += m["moves"]
        else:
            out[k] += m["moves"] * m["out"]
    if not counts:
        return []
    chance = np.eye(len(counts)) - to / pitches[:, None]
    found = np.linalg.solve(chance, np.stack([out / pitches, np.ones(len(counts))], axis=1))
    return [(*c, int(n), float(p), float(e)) for c, n, (p, e) in zip(counts, pitches, found, strict=True)]
