"""Encoding jobs and the report jobs that read scored sequences.

The merged sequences are checkpointed once into the shared storage root: the
vocabulary is fitted on them and the encoding reads them again, so the pitch feed is
not re-read and the lineage is cut before the model stages.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchweave.config import DEFAULT, StudyConfig
from pitchweave.functions.columns import safe_ratio
from pitchweave.operators import encoding as enc
from pitchweave.operators import reports as rep
from pitchweave.operators.sequences import explode_positions, merge_by_pa
from pitchweave.plans import common
from pitchweave.sources.tables import storage_root, write_bundle


def merged_checkpoint(
    spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT, sequences: DataFrame | None = None
) -> DataFrame:
    """One merged sequence per pa_id, from ``sequences`` if the caller has them already."""
    storage_root(spark)
    merged = common.merged(spark, data_dir, cfg) if sequences is None else merge_by_pa(sequences)
    return merged.select("pa_id", "outcome", "tokens", "batters").checkpoint()


def encoded_frame(
    spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT, sequences: DataFrame | None = None
) -> tuple[DataFrame, enc.Vocabulary]:
    """Encoded rows (pa_id, outcome, length, active, tokens) after the early-flag drop, and the vocabulary."""
    merged = merged_checkpoint(spark, data_dir, cfg, sequences)
    vocab = enc.fit_vocabulary(merged)
    encoded = enc.drop_forbidden_features(enc.encode(merged, vocab), cfg.forbidden_positions)
    return encoded, vocab


def sequence_vocabulary(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The encoding vocabulary: every observed pitch type with both flags, F and T."""
    return enc.vocabulary(merged_checkpoint(spark, data_dir, cfg))


def feature_grid(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """All T * F position-token features in natural order, marking those never observed."""
    merged = merged_checkpoint(spark, data_dir, cfg)
    return enc.feature_grid(enc.vocabulary(merged), explode_positions(merged))


def encode_sequences(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The model table: active feature indices per PA, written with its vocabulary."""
    encoded, vocab = encoded_frame(spark, data_dir, cfg)
    vocab_df = spark.createDataFrame([(json.dumps(vocab.to_dict()),)], "vocabulary string")
    path = write_bundle({"data": encoded.select("pa_id", "outcome", "length", "active"), "vocabulary": vocab_df}, "encoded")
    return spark.read.parquet(f"{path}/data")


def decode_features_roundtrip(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Decode every encoded row back to tokens; ``same`` checks that decoding undoes encoding."""
    encoded, vocab = encoded_frame(spark, data_dir, cfg)
    decoded = enc.decode("active", vocab)
    return encoded.select("pa_id", decoded.alias("decoded"), "tokens").select(
        "pa_id", F.col("decoded").alias("tokens"), (F.col("decoded") == F.col("tokens")).alias("same")
    )


def sequence_tensor(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Dense token-major F x T matrix per encoded PA: the recurrent model's input layout."""
    encoded, vocab = encoded_frame(spark, data_dir, cfg)
    return encoded.select("pa_id", F.col("outcome").alias("label"), enc.token_major_tensor("active", vocab).alias("x"))


def spread_positions(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Each encoded sequence in T fixed slots, NULL beyond its length."""
    encoded, vocab = encoded_frame(spark, data_dir, cfg)
    return encoded.select("pa_id", "outcome", enc.spread_positions("tokens", vocab.longest).alias("pitch_slots"))


def collapse_flags(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Features by position and pitch type only, flagged and unflagged tokens merged."""
    encoded, _ = encoded_frame(spark, data_dir, cfg)
    return encoded.select("pa_id", "outcome", enc.collapse_flags("tokens").alias("type_features"))


def drop_multi_hot(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Encoded rows with at most one active token at every position."""
    encoded, vocab = encoded_frame(spark, data_dir, cfg)
    return encoded.where(enc.at_most_one_per_position("active", vocab.size)).select("pa_id", "outcome", "length", "active")


def scored_fixed(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> tuple[DataFrame, enc.Vocabulary]:
    """Encoded rows scored by the fixed rule, with label, prediction and confusion cell."""
    encoded, vocab = encoded_frame(spark, data_dir, cfg)
    scored = (
        encoded.withColumn("label", F.col("outcome"))
        .withColumn("score", rep.fixed_score("tokens"))
        .withColumn("prediction", rep.apply_threshold("score", cfg.threshold))
        .withColumn("cell", rep.cell_of())
    )
    return scored, vocab


def fixed_scorer_predictions(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Score every encoded PA by its share of pitches other than FF and SI, and tag its cell."""
    scored, _ = scored_fixed(spark, data_dir, cfg)
    return scored.select("pa_id", "label", "length", "score", "prediction", "cell")


def log_loss_and_precision(scored: DataFrame, eps: float = 1e-7) -> DataFrame:
    """Mean binary cross-entropy (scores clipped to [eps, 1 - eps]) and precision."""
    s = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col("label") * F.log(s) + (1 - F.col("label")) * F.log(1 - s))
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(loss).alias("loss"),
        safe_ratio(
            F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)), F.count_if(F.col("prediction") == 1)
        ).alias("precision"),
    )


def score_log_loss_precision(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Mean binary cross-entropy and precision of the fixed scorer's predictions."""
    scored, _ = scored_fixed(spark, data_dir, cfg)
    return log_loss_and_precision(scored)


def confusion_matrix(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Counts of actual against predicted class: exactly four rows."""
    scored, _ = scored_fixed(spark, data_dir, cfg)
    return rep.confusion_matrix(scored)


def confusion_by_length(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """A full two-by-two confusion table for every length 1..T."""
    scored, vocab = scored_fixed(spark, data_dir, cfg)
    return rep.confusion_by_length(scored, 1, vocab.longest)


def rates_by_length(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """TPR, TNR, FPR and FNR for lengths 4..14, as the study prints them."""
    scored, _ = scored_fixed(spark, data_dir, cfg)
    return rep.rates_by_length(rep.confusion_by_length(scored, cfg.report_lo, cfg.report_hi))


def cumulative_confusion(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Running confusion totals from length 4 up to each length through 18."""
    scored, _ = scored_fixed(spark, data_dir, cfg)
    return rep.cumulative_confusion(rep.confusion_by_length(scored, cfg.cumulative_lo, cfg.cumulative_hi))


def position_rates(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Token mix at each position within each confusion cell."""
    scored, _ = scored_fixed(spark, data_dir, cfg)
    return rep.position_rates(scored)


def ranked_rate_report(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The rate report in long form: every token per cell and position, ranked by rate at position 3."""
    scored, vocab = scored_fixed(spark, data_dir, cfg)
    return rep.ranked_rates(rep.position_rates(scored), vocab)


def sequence_counts(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The commonest whole sequences among true positives and true negatives."""
    scored, _ = scored_fixed(spark, data_dir, cfg)
    return rep.sequence_counts(scored)


def length_rule_confusion(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Confusion of the length-only rule 'an out when length <= c' for c in 4..16.

    Outcome counts per length (at most T rows) become running totals over lengths, so
    each cut-off reads its counts from one row.
    """
    encoded, vocab = encoded_frame(spark, data_dir, cfg)
    by_len = encoded.groupBy("length").agg(
        F.count_if(F.col("outcome") == 1).alias("_pos"), F.count_if(F.col("outcome") == 0).alias("_neg")
    )
    hi = max(16, vocab.longest)
    lengths = rep.lengths_frame(spark, 0, hi).join(F.broadcast(by_len), "length", "left").fillna(0, ["_pos", "_neg"])
    upto = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    run = lengths.select(
        F.col("length").alias("cutoff"),
        F.sum("_pos").over(upto).cast("long").alias("tp"),
        F.sum("_neg").over(upto).cast("long").alias("fp"),
        F.sum("_pos").over(every).cast("long").alias("_all_pos"),
        F.sum("_neg").over(every).cast("long").alias("_all_neg"),
    ).where(F.col("cutoff").between(4, 16))
    return run.select(
        "cutoff",
        "tp",
        (F.col("_all_neg") - F.col("fp")).alias("tn"),
        "fp",
        (F.col("_all_pos") - F.col("tp")).alias("fn"),
        safe_ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
        safe_ratio(F.col("tp") + F.col("_all_neg") - F.col("fp"), F.col("_all_pos") + F.col("_all_neg")).alias("accuracy"),
    )


def pa_length_by_outcome(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distribution of encoded sequence lengths by outcome."""
    encoded, _ = encoded_frame(spark, data_dir, cfg)
    counts = encoded.groupBy("outcome", "length").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("outcome")))
