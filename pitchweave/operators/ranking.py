"""Consecutive row numbers without sending a whole group to one task.

A plain ``row_number()`` over a window partitioned by a few groups (four confusion
cells, two classes) would sort each group inside a single task. Here rows are first
split into buckets that follow the sort order; a small table of bucket sizes gives
each bucket its offset, and rows are numbered within their bucket only. The bucket
table has one row per (group, bucket), so it is small and is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_order: Sequence[Column],
    row_order: Sequence[Column],
    *,
    out: str = "row_id",
    bucket_cols: Sequence[str] = ("_bucket",),
    offsets_bounded: bool = False,
) -> DataFrame:
    """Add ``out``: 1, 2, ... within each group, following ``bucket_order`` then ``row_order``.

    ``df`` must already carry ``bucket_cols``, and sorting by ``bucket_order`` then
    ``row_order`` must equal sorting by ``row_order`` alone (a bucket is a range of the
    order). ``row_order`` must be a total order within a group for repeatable numbers.
    ``offsets_bounded`` says the (group, bucket) table has a proven small size, so it is
    broadcast; otherwise it is joined by shuffle.
    """
    sizes = df.groupBy(*group_cols, *bucket_cols).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group_cols).orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    joined = df.join(F.broadcast(offsets) if offsets_bounded else offsets, [*group_cols, *bucket_cols])
    within = Window.partitionBy(*group_cols, *bucket_cols).orderBy(*row_order)
    return joined.withColumn(out, (F.row_number().over(within) + F.col("_offset")).cast("long")).drop(
        "_offset", *[c for c in bucket_cols if c.startswith("_")]
    )


# Rows one task should number at most; buckets are made finer until a bucket holds about this many.
TARGET_BUCKET_ROWS = 1_000_000
MIN_BUCKET_BITS = 10
MAX_BUCKET_BITS = 18


def bucket_bits(rows: int | None) -> int:
    """Hash bits giving buckets of about ``TARGET_BUCKET_ROWS`` rows for ``rows`` rows.

    Between 10 and 18 bits, so the bucket table stays small enough to broadcast.
    """
    if not rows or rows <= TARGET_BUCKET_ROWS << MIN_BUCKET_BITS:
        return MIN_BUCKET_BITS
    return min(MAX_BUCKET_BITS, math.ceil(math.log2(rows / TARGET_BUCKET_ROWS)))


def hash_numbered(
    df: DataFrame,
    group_cols: Sequence[str],
    hash_col: str,
    tie_col: str,
    *,
    out: str = "row_id",
    rows: int | None = None,
) -> DataFrame:
    """Number rows in ascending (``hash_col``, ``tie_col``) order within each group.

    ``hash_col`` is a uniform 60-bit hash, so its top bits split every group into
    buckets of equal size, whatever the group's size. ``rows``, a known row count,
    picks the number of bits (``bucket_bits``); the numbers do not depend on it, since
    a bucket is a range of the hash order. The bucket table is bounded by the number of
    groups times 2**bits.
    """
    bits = bucket_bits(rows)
    with_bucket = df.withColumn("_bucket", F.shiftright(F.col(hash_col), 60 - bits))
    return numbered(
        with_bucket,
        group_cols,
        [F.col("_bucket").asc()],
        [F.col(hash_col).asc(), F.col(tie_col).asc()],
        out=out,
        offsets_bounded=True,
    )
