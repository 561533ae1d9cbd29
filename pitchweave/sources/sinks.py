"""Writers for the study's text outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchweave.config import CELL_TITLES
from pitchweave.operators.encoding import Vocabulary
from pitchweave.operators.reports import rate_text


def sectioned_report(ranked: DataFrame, longest: int) -> DataFrame:
    """The rate report as text rows: four titled sections, one row per token.

    ``ranked`` holds (cell, token, position, rank, count, rate). Each section opens with a
    row repeating its title in every column; token rows follow in rank order with
    ``count_i`` and ``rate_i`` for every position. ``line`` gives the row order. The
    report has 4 * (F + 1) rows, so the pivot runs over a small table.
    """
    value_cols: list[Column] = []
    names: list[str] = []
    for p in range(1, longest + 1):
        at = F.col("position") == p
        value_cols.append(F.max(F.when(at, F.col("count"))).cast("string").alias(f"count_{p}"))
        value_cols.append(F.max(F.when(at, rate_text("rate"))).alias(f"rate_{p}"))
        names += [f"count_{p}", f"rate_{p}"]
    order = F.create_map(*[x for i, (code, _) in enumerate(CELL_TITLES) for x in (F.lit(code), F.lit(i))])
    titles = F.create_map(*[x for code, title in CELL_TITLES for x in (F.lit(code), F.lit(title))])
    body = ranked.groupBy("cell", "token", "rank").agg(*value_cols)
    body = body.select(
        (order[F.col("cell")] * 100000 + F.col("rank")).cast("long").alias("line"), F.col("token").alias("type"), *names
    )
    heads = ranked.select("cell").distinct().unionByName(
        ranked.sparkSession.createDataFrame([(c,) for c, _ in CELL_TITLES], "cell string")
    ).distinct()
    heads = heads.select(
        (order[F.col("cell")] * 100000).cast("long").alias("line"),
        titles[F.col("cell")].alias("type"),
        *[titles[F.col("cell")].alias(n) for n in names],
    )
    return heads.unionByName(body)


REPORT_CSV_OPTIONS = {"header": "true", "quoteAll": "true"}


def report_for_csv(report: DataFrame) -> DataFrame:
    """The report in line order in one partition, ready for one CSV file without row names."""
    return report.orderBy("line").drop("line").coalesce(1)


def one_hot_columns(active: str, vocab: Vocabulary) -> list[Column]:
    """One 0/1 column per grid feature ``<position>_<token>``, in feature-index order."""
    cols = []
    for p in range(1, vocab.longest + 1):
        for i, tok in enumerate(vocab.tokens):
            idx = (p - 1) * vocab.size + i
            cols.append(F.array_contains(F.col(active), F.lit(idx)).cast("int").alias(f"{p}_{tok}"))
    return cols


def predictions_for_csv(scored: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Label, prediction and every one-hot column of each scored sample (written in parallel)."""
    return scored.select("label", "prediction", *one_hot_columns("active", vocab))


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write the sectioned report to ``path`` as one quoted CSV file; fails if ``path`` exists."""
    report_for_csv(report).write.mode("errorifexists").options(**REPORT_CSV_OPTIONS).csv(path)


def write_predictions_csv(scored: DataFrame, vocab: Vocabulary, path: str) -> None:
    """Write label, prediction and one-hot columns to a CSV folder at ``path``; fails if it exists."""
    predictions_for_csv(scored, vocab).write.mode("errorifexists").option("header", "true").csv(path)
