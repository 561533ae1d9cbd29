"""Applying the correction log to the clean pitch table.

For each pitch key and field the governing revision is the latest (greatest
``revised_at``, ties to the greater ``revision_id``). A pitch whose latest revision over
all fields is a delete disappears; otherwise each field whose governing revision is an
update takes its new value, NULL included. Revisions of missing pitches never insert
rows. The result depends only on the base table and the set of revisions, so applying
the same log twice gives the same table.

The log is reduced to one row per revised pitch before it meets the pitch table. A small
summary is broadcast; with a large one only pitches that may be revised are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchweave.config import PITCH_KEY
from pitchweave.operators.joins import BROADCAST_ROW_LIMIT, split_by_match

REVISED_FIELDS = ("pitch_type", "description", "events")


def latest_revision(cond=None):
    """The greatest revision by time and id, only of rows that meet ``cond`` if given."""
    order = F.struct("revised_at", "revision_id", "action", "new_value")
    if cond is not None:
        order = F.when(cond, order)
    return F.max(order)


def revision_summary(revisions: DataFrame, fields: tuple[str, ...] = REVISED_FIELDS) -> DataFrame:
    """One row per revised pitch key: count, whether deleted, and each field's governing revision."""
    distinct = revisions.dropDuplicates(["revision_id"])
    aggs = [F.count(F.lit(1)).alias("revisions"), latest_revision().alias("_last")]
    aggs += [latest_revision(F.col("field") == f).alias(f"_rev_{f}") for f in fields]
    return distinct.groupBy(*PITCH_KEY).agg(*aggs).withColumn("_deleted", F.col("_last.action") == "delete").drop("_last")


def apply_revisions(pitches: DataFrame, revisions: DataFrame, fields: tuple[str, ...] = REVISED_FIELDS) -> DataFrame:
    """The pitch table with revisions applied and a ``revisions`` count per pitch.

    The log's row count bounds the summary's rows, so the summary is broadcast when that
    bound is small and the pitch table is not shuffled again by pitch key.
    """
    return apply_summary(pitches, revision_summary(revisions, fields), fields, summary_bound=revisions.count())


def apply_summary(
    pitches: DataFrame,
    summary: DataFrame,
    fields: tuple[str, ...] = REVISED_FIELDS,
    *,
    summary_bound: int | None = None,
) -> DataFrame:
    """Apply per-pitch revision summaries (count, deleted flag, governing revision per field).

    A table that was already revised is revised again from the same log to the same
    result: its old ``revisions`` column is replaced, not added to. ``summary_bound``, a
    proven bound on the summary's rows, lets a small summary be broadcast; a summary row
    holds several revisions, so the row limit is a quarter of the usual one.
    """
    base = pitches.drop("revisions") if "revisions" in pitches.columns else pitches
    key = list(PITCH_KEY)
    if summary_bound is None:
        joined = base.join(summary, key, "left")
    elif summary_bound <= BROADCAST_ROW_LIMIT // 4:
        joined = base.join(F.broadcast(summary), key, "left")
    else:
        touched, untouched = split_by_match(base, summary, key)
        joined = touched.join(summary, key, "left").unionByName(untouched, allowMissingColumns=True)
    out = joined.where(~F.coalesce(F.col("_deleted"), F.lit(False)))
    for f in fields:
        rev = F.col(f"_rev_{f}")
        out = out.withColumn(f, F.when(rev["action"] == "update", rev["new_value"]).otherwise(F.col(f)))
    return out.withColumn("revisions", F.coalesce(F.col("revisions"), F.lit(0)).cast("long")).drop(
        "_deleted", *[f"_rev_{f}" for f in fields]
    )


def revision_conflicts(revisions: DataFrame) -> DataFrame:
    """(pitch, field) groups where two or more revisions share the latest time.

    ``tied`` counts them and ``values`` counts their distinct (action, new_value) pairs,
    NULL counting as a value. Two aggregates, both combined map-side: first per
    (pitch, field, time), then the latest time per (pitch, field), so a pitch revised
    a huge number of times never sends its revisions to one task.
    """
    per_time = revisions.groupBy(*PITCH_KEY, "field", "revised_at").agg(
        F.count(F.lit(1)).alias("tied"),
        F.count_distinct(F.struct("action", "new_value")).alias("values"),
    )
    latest = per_time.groupBy(*PITCH_KEY, "field").agg(F.max(F.struct("revised_at", "tied", "values")).alias("_l"))
    return latest.select(*PITCH_KEY, "field", "_l.tied", "_l.values").where(F.col("tied") >= 2)
