"""Cleaning the raw pitch feed: validation, repeated deliveries and conflicting copies.

The feed repeats rows (exact copies and re-deliveries that differ only in
``ingested_at``). Every analysis counts a pitch key once. Copies are first collapsed
by a hash aggregate on the pitch key and the carried columns, whose partial step runs
in every map task before the shuffle: a pitch delivered a huge number of times is
reduced where it is read and never lands whole in one task. What is left per key is
one row per distinct version, normally one. Those rows are hash-partitioned by the
plate-appearance key ``(game_pk, at_bat_number)``, where a small window keeps the
earliest version; the per-PA windows that follow reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchweave.config import PA_KEY, PITCH_KEY

# Validation rules of the raw feed, checked in this order; the first failure names the row.
VALIDATION_RULES: tuple[tuple[str, str], ...] = (
    ("bad_count", "balls outside 0..3 or strikes outside 0..2"),
    ("bad_number", "pitch_number or at_bat_number below 1"),
    ("bad_date", "game_year differs from the year of game_date"),
    ("bad_team", "away_team equals home_team"),
)


def _fails(rule: str) -> Column:
    """True when the row fails ``rule``; a NULL in a checked column fails it."""
    if rule == "bad_count":
        ok = F.col("balls").between(0, 3) & F.col("strikes").between(0, 2)
    elif rule == "bad_number":
        ok = (F.col("pitch_number") >= 1) & (F.col("at_bat_number") >= 1)
    elif rule == "bad_date":
        ok = F.col("game_year") == F.year("game_date")
    elif rule == "bad_team":
        ok = F.col("away_team") != F.col("home_team")
    else:
        raise ValueError(rule)
    return ~F.coalesce(ok, F.lit(False))


def first_failed_rule(rules: tuple[tuple[str, str], ...] = VALIDATION_RULES) -> Column:
    """Name of the first rule a row fails, NULL when it passes all of them."""
    expr = F.lit(None).cast("string")
    for name, _ in reversed(rules):
        expr = F.when(_fails(name), F.lit(name)).otherwise(expr)
    return expr


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with their ``rule``)."""
    tagged = raw.withColumn("rule", first_failed_rule())
    return tagged.where(F.col("rule").isNull()).drop("rule"), tagged.where(F.col("rule").isNotNull())


def row_digest(columns: Sequence[str]) -> Column:
    """The first 16 bytes of the SHA-256 of a row's values; NULL, empty text and shifted values all differ."""
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)), 1, 16)


def by_plate_appearance(df: DataFrame) -> DataFrame:
    """Hash-partition by ``(game_pk, at_bat_number)``.

    Every later window or grouping whose keys include these two columns reuses this
    partitioning, so each deduplicated pitch is shuffled once more at most. A PA holds
    a few dozen pitches once copies are collapsed, so no partition key is hot even
    when one pitcher throws a large share.
    """
    return df.repartition(*PA_KEY)


def distinct_pitches(
    raw: DataFrame, *, columns: Sequence[str] | None = None, fail_on_conflict: bool = False
) -> DataFrame:
    """One row per pitch key: the key, ``ingested_at``, ``columns`` and ``first_ingested_at``.

    ``columns`` (default: every raw column) are the columns carried; naming only those
    a job reads keeps the scan and the shuffle narrow. The row kept is the earliest
    arrival (a NULL ``ingested_at`` arrives last), and ``first_ingested_at`` is its time.

    Copies that differ in anything but ``ingested_at`` are conflicts. With
    ``fail_on_conflict`` every raw column is compared, those not carried by a digest,
    and the job fails when a key has two distinct versions; otherwise the earliest
    version wins.
    """
    payload = [c for c in raw.columns if c not in PITCH_KEY and c != "ingested_at"]
    keep = payload if columns is None else [c for c in columns if c in payload]
    compared: list = list(keep)
    if fail_on_conflict and len(keep) < len(payload):
        compared.append(row_digest([c for c in payload if c not in keep]).alias("_others"))
    versions = by_plate_appearance(raw.groupBy(*PITCH_KEY, *compared).agg(F.min("ingested_at").alias("ingested_at")))
    key = Window.partitionBy(*PITCH_KEY)
    ranked = versions.withColumn("_version", F.row_number().over(key.orderBy(F.col("ingested_at").asc_nulls_last())))
    keep_row = F.col("_version") == 1
    if fail_on_conflict:
        ranked = ranked.withColumn("_versions", F.count(F.lit(1)).over(key))
        keep_row = F.when(F.col("_versions") > 1, F.raise_error(F.lit("conflicting rows share a pitch key"))).otherwise(
            keep_row
        )
    out = [c for c in raw.columns if c in PITCH_KEY or c == "ingested_at" or c in keep]
    return ranked.where(keep_row).select(*out, F.col("ingested_at").alias("first_ingested_at"))
