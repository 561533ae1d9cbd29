"""Shards of nearly equal size by longest-processing-time scheduling.

Rows with equal text stay together. Their groups go to the least-loaded shard, largest
group first. Only groups large enough to matter are scheduled one by one; there are few
of them, since together they can't be larger than the table. All smaller groups are
first dealt into many small bundles, which are then scheduled like groups. So the heap on
the driver holds a fixed number of entries, whatever the number of rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchweave.llm.store import saved
from pitchweave.operators.ranking import hash_numbered

# A group of at least 1 / BUNDLES of a shard is scheduled by itself.
BUNDLES = 1024
# What a row takes besides its text.
ROW_BYTES = 8


def longest_first(sizes: Sequence[int], shards: int) -> list[int]:
    """The shard of each job: largest job first, always to the least-loaded shard."""
    loads = [(0, s) for s in range(shards)]
    out = [0] * len(sizes)
    for job in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = heapq.heappop(loads)
        out[job] = shard
        heapq.heappush(loads, (load + sizes[job], shard))
    return out


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    ``size`` is the UTF-8 length of ``text`` plus ``ROW_BYTES``; shards come out nearly
    equal in total size, unless one group alone is larger than a shard. ``slot`` numbers
    the rows of a shard from 0. Null texts form a group of their own and count as empty;
    null or repeated ``doc_id`` values are rows like others. Other columns are not used.
    """
    rows = saved(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(ROW_BYTES).cast("long")).alias("size"),
            F.coalesce(F.crc32("text"), F.lit(0).cast("long")).alias("text_crc32"),
            F.coalesce(F.md5("text"), F.lit("null")).alias("group"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "sharding",
    )
    jobs = shards * BUNDLES
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64("group"), F.lit(jobs)))
    large = F.col("size") * jobs >= total
    scheduled = groups.groupBy(F.when(large, F.col("group")).otherwise(bundle).alias("job")).agg(F.sum("size").alias("size"))
    listed = scheduled.orderBy(F.desc("size"), "job").collect()  # at most 2 * jobs
    placed = longest_first([r["size"] for r in listed], shards)
    spark = docs.sparkSession
    plan = spark.createDataFrame([(r["job"], s) for r, s in zip(listed, placed, strict=True)], "job string, shard int")
    alone = plan.where(~F.col("job").startswith("bundle ")).withColumnsRenamed({"job": "group", "shard": "own_shard"})
    out = (
        rows.join(F.broadcast(alone), "group", "left")
        .withColumn("job", bundle)
        .join(F.broadcast(plan), "job", "left")
        .select("doc_id", "size", "text_crc32", "row", F.coalesce("own_shard", "shard").alias("shard"))
        .withColumn("hash", F.shiftrightunsigned(F.xxhash64("row"), 4))
    )
    out = hash_numbered(out, ["shard"], "hash", "row", out="slot")
    return out.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))
