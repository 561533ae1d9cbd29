"""Gapped patterns: tokens in this order, with any others in between."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _tree(patterns: list[list[str]]) -> dict:
    """Nested dictionaries from token to what may follow; the number of a pattern is at ``None``."""
    root: dict = {}
    for number, pattern in enumerate(patterns):
        node = root
        for token in pattern:
            node = node.setdefault(token, {})
        node[None] = number
    return root


def held_patterns(tokens: list[str], tree: dict) -> list[int]:
    """Numbers of the patterns in ``tree`` that ``tokens`` holds, each once: their earliest places are followed."""
    found, open_nodes = [], [(tree, 0)]
    while open_nodes:
        node, start = open_nodes.pop()
        if None in node:
            found.append(node[None])
        seen = set()
        for place in range(start, len(tokens)):
            token = tokens[place]
            if token in node and token not in seen:
                seen.add(token)
                open_nodes.append((node[token], place + 1))
    return found


def gapped_patterns(sequences: DataFrame, *, min_support: float = 0.01) -> DataFrame:
    """``pattern`` (array), ``pas`` and ``outs`` for every frequent pattern of two tokens or more.

    ``sequences`` has ``tokens`` and ``outcome``. Equal sequences with one outcome are
    counted as one row first. Patterns are mined across the cluster; a second pass counts the
    outs among their holders. A sequence of ``n`` tokens holds fewer than ``2**n`` patterns
    and each one found needs a share of all sequences, so there are at most
    ``2**n / min_support`` of them, whatever the number of sequences: they go to all tasks.
    """
    spark = sequences.sparkSession
    total, longest = sequences.agg(F.count(F.lit(1)), F.max(F.size("tokens"))).first()
    schema = "pattern array<string>, pas long, outs long"
    if not longest:
        return spark.createDataFrame([], schema)
    items = sequences.select(F.transform("tokens", lambda t: F.array(t)).alias("sequence"))
    # Half a sequence less than needed keeps rounding errors from asking for one too many.
    needed = max(1, math.ceil(min_support * total - 1e-6))
    miner = PrefixSpan(minSupport=(needed - 0.5) / total, maxPatternLength=longest)
    mined = miner.findFrequentSequentialPatterns(items).where(F.size("sequence") > 1)
    patterns = [row[0] for row in mined.select(F.flatten("sequence")).collect()]
    shared = spark.sparkContext.broadcast((patterns, _tree(patterns)))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        patterns, tree = shared.value
        pas, outs = [0] * len(patterns), [0] * len(patterns)
        for frame in frames:
            for tokens, outcome, n in zip(frame["tokens"], frame["outcome"], frame["n"], strict=True):
                for k in held_patterns(list(tokens), tree):
                    pas[k] += n
                    outs[k] += n * outcome
        rows = [(p, a, b) for p, a, b in zip(patterns, pas, outs, strict=True) if a]
        yield pd.DataFrame(rows, columns=["pattern", "pas", "outs"])

    distinct = sequences.groupBy("tokens", "outcome").agg(F.count(F.lit(1)).alias("n"))
    counts = distinct.mapInPandas(count, schema)
    return counts.groupBy("pattern").agg(F.sum("pas").alias("pas"), F.sum("outs").alias("outs"))
