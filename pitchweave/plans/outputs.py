"""Jobs that write the study's files and run the whole study end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchweave.config import DEFAULT, StudyConfig
from pitchweave.models import training
from pitchweave.operators import encoding as enc
from pitchweave.operators import reports as rep
from pitchweave.operators.sequences import SEQUENCE_COLUMNS
from pitchweave.plans import common, modeling, models
from pitchweave.sources.sinks import REPORT_CSV_OPTIONS, predictions_for_csv, report_for_csv, sectioned_report
from pitchweave.sources.tables import saved, table_of, write_version


def sectioned_report_csv(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Write the fixed scorer's rate report as one quoted CSV with four titled sections."""
    scored, vocab = modeling.scored_fixed(spark, data_dir, cfg)
    report = sectioned_report(rep.ranked_rates(rep.position_rates(scored), vocab), vocab.longest)
    path = write_version(report_for_csv(report), "rate_report", fmt="csv", options=REPORT_CSV_OPTIONS)
    return spark.read.option("header", True).csv(path)


def _rnn_scored(spark: SparkSession, data_dir: str, cfg: StudyConfig, sequences: DataFrame | None = None):
    samples, vocab, result = models.fit_recurrent(spark, data_dir, cfg, sequences=sequences)
    test = samples.where(F.col("split") == "test")
    scored = training.score(test, result.vec, result.shape, cfg.threshold, keep=("sample_id", "pa_id", "label", "active"))
    return scored, vocab, result


def write_predictions_csv(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Write label, recurrent-model prediction and one-hot columns of every test sample as CSV."""
    scored, vocab, _ = _rnn_scored(spark, data_dir, cfg)
    path = write_version(predictions_for_csv(scored, vocab), "predictions_csv", fmt="csv", options={"header": "true"})
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def outcome_study_end_to_end(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Run the whole study: sequences, encoding, balancing and split, training, scoring and reports.

    Every artifact is written under the storage root; the result lists them with their
    row counts. Sequences are made once, for their table and for the classifier; scored
    test rows are checkpointed once and every report reads them.
    """
    sequences = saved(common.sequences(spark, data_dir, cfg, fail_on_conflict=True), "sequences")
    path = write_version(sequences.select(*SEQUENCE_COLUMNS, "game_year"), "sequences", partition_by=("game_year",))
    seq_rows = spark.read.parquet(path).count()
    scored, vocab, result = _rnn_scored(spark, data_dir, cfg, sequences)
    model_path = models.save_model(spark, result, vocab, table_of("rnn_model", data_dir))
    scored = (
        scored.withColumn("tokens", enc.decode("active", vocab))
        .withColumn("length", F.size("active"))
        .withColumn("cell", rep.cell_of())
        .checkpoint()
    )
    by_length = rep.confusion_by_length(scored, 1, max(vocab.longest, 1))
    artifacts = {
        "rates_by_length": rep.rates_by_length(rep.confusion_by_length(scored, cfg.report_lo, cfg.report_hi)),
        "cumulative_confusion": rep.cumulative_confusion(
            rep.confusion_by_length(scored, cfg.cumulative_lo, cfg.cumulative_hi)
        ),
        "confusion_by_length": by_length,
        "confusion_matrix": rep.confusion_matrix(scored),
        "position_rates": rep.position_rates(scored),
        "sequence_counts": rep.sequence_counts(scored),
        "scores": modeling.log_loss_and_precision(scored),
    }
    rows = [("sequences", seq_rows, ""), ("model", 1, model_path)]
    for name, df in artifacts.items():
        path = write_version(df, f"study_{name}")
        rows.append((name, spark.read.parquet(path).count(), path))
    ranked = rep.ranked_rates(rep.position_rates(scored), vocab)
    report = sectioned_report(ranked, vocab.longest)
    path = write_version(report_for_csv(report), "study_rate_report", fmt="csv", options=REPORT_CSV_OPTIONS)
    rows.append(("rate_report_csv", spark.read.option("header", True).csv(path).count(), path))
    return spark.createDataFrame(rows, "artifact string, rows bigint, path string")
