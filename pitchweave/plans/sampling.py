"""Balancing and splitting jobs over the encoded model table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchweave.config import DEFAULT, StudyConfig
from pitchweave.operators import sampling as smp
from pitchweave.plans.modeling import encoded_frame
from pitchweave.sources.tables import write_bundle


def _encoded(spark: SparkSession, data_dir: str, cfg: StudyConfig) -> DataFrame:
    encoded, _ = encoded_frame(spark, data_dir, cfg)
    return encoded.select("pa_id", "outcome")


def class_balance(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Encoded PAs per outcome and the majority class; fails when a class is empty."""
    return smp.class_balance(_encoded(spark, data_dir, cfg))


def oversample_minority(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Majority rows once plus as many seeded draws with replacement from the minority."""
    return smp.oversample(_encoded(spark, data_dir, cfg), cfg.seed).select("draw_id", "pa_id", "outcome")


def undersample_majority(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Minority rows plus an equal number of majority rows drawn without replacement."""
    return smp.undersample(_encoded(spark, data_dir, cfg), cfg.seed)


def shuffled_samples(encoded: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Balanced samples of ``encoded`` numbered 1..N in seeded random order, all columns kept."""
    over = smp.oversample(encoded, cfg.seed)
    rows = 2 * max(smp.class_sizes(encoded).values())
    return smp.shuffle_ids(over, cfg.seed, key="draw_id", rows=rows).drop("draw_id")


def shuffle_sample_ids(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The balanced samples in seeded random order, numbered 1..N."""
    return shuffled_samples(_encoded(spark, data_dir, cfg), cfg).select("sample_id", "pa_id", "outcome")


def split_encoded(encoded: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Oversample, shuffle and split ``encoded`` as the study does, all columns kept."""
    shuffled = shuffled_samples(encoded, cfg).checkpoint()
    return smp.split_rows(shuffled, cfg.seed, cfg.train_fraction, key="sample_id")


def split_samples(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Oversample, shuffle and split as the study does: copies of a PA may fall on both sides."""
    return split_encoded(_encoded(spark, data_dir, cfg), cfg).select("sample_id", "pa_id", "outcome", "split")


def train_test_split(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The study's split, written as train and test tables under one version."""
    split = split_samples(spark, data_dir, cfg)
    path = write_bundle(
        {"train": split.where(F.col("split") == "train"), "test": split.where(F.col("split") == "test")}, "samples"
    )
    return spark.read.parquet(f"{path}/train").unionByName(spark.read.parquet(f"{path}/test"))


def split_then_balance_encoded(encoded: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Split PAs first, then oversample only the training side: no PA is on both sides.

    All columns of ``encoded`` are kept, plus ``sample_id`` and ``split``.
    """
    encoded = encoded.checkpoint()
    cols = encoded.columns
    by_pa = smp.split_rows(encoded, cfg.seed, cfg.train_fraction, key="pa_id", salt="split-pa")
    train = by_pa.where(F.col("split") == "train").select(*cols)
    test = by_pa.where(F.col("split") == "test").select(*cols)
    balanced = smp.oversample(train, cfg.seed, salt="over-train").select(
        F.concat(F.lit("train:"), F.col("draw_id").cast("string")).alias("_key"), *cols, F.lit("train").alias("split")
    )
    held = test.select(F.concat(F.lit("test:"), F.col("pa_id")).alias("_key"), *cols, F.lit("test").alias("split"))
    both = balanced.unionByName(held)
    # Oversampling the training side at most doubles it, so twice the input bounds the rows.
    rows = 2 * encoded.count()
    return smp.shuffle_ids(both, cfg.seed, key="_key", salt="shuffle-split", rows=rows).drop("_key")


def split_then_balance_frame(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return split_then_balance_encoded(_encoded(spark, data_dir, cfg), cfg).select("sample_id", "pa_id", "outcome", "split")


def split_then_balance(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Split encoded PAs by pa_id, then balance the training side only."""
    return split_then_balance_frame(spark, data_dir, cfg)


def expected_train_size(n: int, fraction: float) -> int:
    return smp.round_half_even(Decimal(n) * Decimal(str(fraction)))
