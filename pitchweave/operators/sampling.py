"""Exact-size, repeatable sampling.

Every random choice is a seeded 60-bit MD5 hash of ``seed:salt:key``, so the same seed
and input give the same rows on any partitioning and in any engine. Sizes are exact
(unlike ``DataFrame.sample``): rows are numbered in hash order with bucketed offsets
(``ranking.hash_numbered``), never by a global sort in one task, and a draw picks a
row by its number.

Only class sizes reach the driver: two counts.
"""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchweave.functions.columns import seeded_hash
from pitchweave.operators.joins import BROADCAST_ROW_LIMIT
from pitchweave.operators.ranking import hash_numbered


def class_sizes(df: DataFrame, label: str = "outcome") -> dict[int, int]:
    rows = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    sizes = {0: 0, 1: 0}
    for r in rows:
        sizes[int(r[label])] = int(r["n"])
    return sizes


def majority_class(sizes: dict[int, int]) -> int:
    """The larger class; a tie goes to 1. Fails when a class is empty."""
    if sizes.get(0, 0) == 0 or sizes.get(1, 0) == 0:
        raise ValueError(f"cannot balance classes: sizes are {sizes}")
    return 1 if sizes[1] >= sizes[0] else 0


def class_balance(df: DataFrame, label: str = "outcome") -> DataFrame:
    """Two rows: each class's size and whether it is the majority kept by balancing."""
    sizes = class_sizes(df, label)
    major = majority_class(sizes)
    spark = df.sparkSession
    return spark.createDataFrame(
        [(c, sizes[c], c == major) for c in (0, 1)], f"{label} int, n bigint, majority boolean"
    )


def round_half_even(x: Decimal) -> int:
    return int(x.quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def oversample(df: DataFrame, seed: int, *, key: str = "pa_id", label: str = "outcome", salt: str = "over") -> DataFrame:
    """Every majority row once plus ``n_major`` uniform draws with replacement from the minority.

    Columns: ``draw_id`` (1..n_major for majority rows, then one per draw) and every input
    column, so features travel with their draws and need no later join by key. The
    minority side is broadcast when its exact size is within the limit (a quarter of it
    when rows carry more than key and label), so a small minority drawn many times never
    makes a hot join key; a larger minority is drawn about n_major / n_minor times per
    row, spread over many keys.
    """
    sizes = class_sizes(df, label)
    major = majority_class(sizes)
    n_major, n_minor = sizes[major], sizes[1 - major]
    spark = df.sparkSession
    cols = df.columns
    majority = hash_numbered(
        df.where(F.col(label) == major).withColumn("_h", seeded_hash(seed, f"{salt}-major", key)),
        [],
        "_h",
        key,
        out="draw_id",
        rows=n_major,
    ).select("draw_id", *cols)
    minority = hash_numbered(
        df.where(F.col(label) == 1 - major).withColumn("_h", seeded_hash(seed, f"{salt}-minor", key)),
        [],
        "_h",
        key,
        out="_row",
        rows=n_minor,
    ).select("_row", *cols)
    draws = spark.range(1, n_major + 1).select(
        (F.col("id") + F.lit(n_major)).alias("draw_id"),
        (F.pmod(seeded_hash(seed, f"{salt}-draw", F.col("id")), F.lit(n_minor)) + 1).alias("_row"),
    )
    limit = BROADCAST_ROW_LIMIT if len(cols) <= 2 else BROADCAST_ROW_LIMIT // 4
    side = F.broadcast(minority) if n_minor <= limit else minority
    drawn = draws.join(side, "_row").select("draw_id", *cols)
    return majority.unionByName(drawn)


def undersample(df: DataFrame, seed: int, *, key: str = "pa_id", label: str = "outcome", salt: str = "under") -> DataFrame:
    """Every minority row once plus ``n_minor`` majority rows drawn without replacement."""
    sizes = class_sizes(df, label)
    major = majority_class(sizes)
    n_minor = sizes[1 - major]
    majority = hash_numbered(
        df.where(F.col(label) == major).withColumn("_h", seeded_hash(seed, salt, key)),
        [],
        "_h",
        key,
        out="_row",
        rows=sizes[major],
    )
    kept = majority.where(F.col("_row") <= n_minor).select(*df.columns)
    return df.where(F.col(label) == 1 - major).unionByName(kept)


def shuffle_ids(
    df: DataFrame, seed: int, *, key: str, salt: str = "shuffle", out: str = "sample_id", rows: int | None = None
) -> DataFrame:
    """Give each row a distinct id 1..N in a seeded uniformly random order.

    ``rows``, when the caller knows the row count, sizes the numbering buckets.
    """
    return hash_numbered(df.withColumn("_h", seeded_hash(seed, salt, key)), [], "_h", key, out=out, rows=rows).drop("_h")


def split_rows(
    df: DataFrame, seed: int, fraction: float, *, key: str, salt: str = "split", out: str = "split"
) -> DataFrame:
    """Mark exactly round(fraction * N) rows (halves to even) ``train``, chosen uniformly; the rest ``test``."""
    n = df.count()
    n_train = round_half_even(Decimal(n) * Decimal(str(fraction)))
    numbered = hash_numbered(df.withColumn("_h", seeded_hash(seed, salt, key)), [], "_h", key, out="_row", rows=n)
    return numbered.withColumn(out, F.when(F.col("_row") <= n_train, F.lit("train")).otherwise(F.lit("test"))).drop(
        "_row", "_h"
    )
