"""Connected components of a graph too large for one machine, by alternating stars.

Every step is an aggregate and a join over the links, so no component, however large,
has to fit a task, and nothing but a row count and a checksum reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchweave.llm.store import saved


def _hook(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them and the node itself."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    tied = links.join(least, "u")
    if larger_only:
        return tied.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return tied.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
        least.select("u", F.col("m").alias("v"))
    )


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node that has a link.

    ``links`` has two long columns ``a`` and ``b``; direction, order and repeats don't
    matter, and a link of a node with itself or with null counts for nothing.
    """
    down = links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    )
    down = saved(down.distinct(), "links")
    before = None
    while (state := _state(down)) != before and state[0]:
        before = state
        both = down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Large star: larger neighbours go to the smallest neighbour. Small star: all smaller ones do.
        wide = _hook(both, True).where("u <> v").distinct()
        down = saved(_hook(wide, False).where("u <> v").distinct(), "links")
    return down.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        down.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
