"""Joins against small tables, broadcast only behind a proven size bound.

A broadcast copies a table to every executor, so it is taken only when a cheap
upper bound on the table's rows is within a limit. The bound comes from counting
the distinct keys of a few pruned input columns, which reads far less than the
join's inputs; above the limit the join falls back to a shuffle join, where
adaptive execution splits skewed keys. When few rows of a large table have a match,
``split_by_match`` keeps the others out of that shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row bound for which a small side is broadcast.
BROADCAST_ROW_LIMIT = 2_000_000
# Bits that mark the keys of a join's smaller side: a million 64-bit words at most, whatever its size.
MATCH_BITS = 2**26


def distinct_bound(df: DataFrame, cols: Sequence[str]) -> int:
    """Exact number of distinct ``cols`` combinations: a bound on any aggregate by them."""
    return df.select(*cols).distinct().count()


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    bound_rows: int,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``small`` into ``big``; broadcast it only when ``bound_rows`` is within ``limit``."""
    on = on if isinstance(on, str) else list(on)
    if bound_rows <= limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def split_by_match(big: DataFrame, small: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of ``big`` that may have a match in ``small``, and the rows that have none, without a shuffle of ``big``.

    Every key of ``small`` sets one of ``MATCH_BITS`` bits, and these are broadcast. Rows that
    only share a bit with a key are among the first, so join those as usual. The ``on``
    columns must have the same types on both sides.
    """
    key = F.pmod(F.xxhash64(*on), F.lit(MATCH_BITS))
    word, bit = F.floor(key / 64).alias("_word"), (key % 64).cast("int").alias("_bit")
    words = small.select(word, bit).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    marked = big.select("*", word, bit).join(F.broadcast(words), "_word", "left")
    may_match = F.coalesce(F.getbit("_bits", "_bit") == 1, F.lit(False))
    return marked.where(may_match).select(*big.columns), marked.where(~may_match).select(*big.columns)
