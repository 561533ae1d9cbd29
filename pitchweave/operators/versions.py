"""Every past state of the pitch table, as spans of time in which a pitch stayed the same.

A correction counts from its ``revised_at`` on, or from the pitch's arrival if that is
later. Only revised pitches are shuffled: their corrections are first reduced to one row
per pitch and time by an aggregate that map tasks combine, and the spans then come from
windows over one pitch, which share one sort. All other pitches have one open span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchweave.config import PITCH_KEY
from pitchweave.operators.joins import join_small, split_by_match
from pitchweave.operators.revisions import REVISED_FIELDS


def _changes(revisions: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """One row per pitch and time of revision: the last action then, and each field's last revision then."""
    latest = lambda cond: F.max(F.when(cond, F.struct("revision_id", "action", "new_value")))
    return (
        revisions.dropDuplicates(["revision_id"])
        .groupBy(*PITCH_KEY, "revised_at")
        .agg(
            (F.max(F.struct("revision_id", "action"))["action"] == "delete").alias("_deleted"),
            *(latest(F.col("field") == f).alias(f"_rev_{f}") for f in fields),
        )
    )


def pitch_versions(pitches: DataFrame, revisions: DataFrame, fields: tuple[str, ...] = REVISED_FIELDS) -> DataFrame:
    """One row per pitch and longest span in which it exists and ``fields`` stay equal.

    ``pitches`` holds the loaded pitches with ``first_ingested_at``. A span includes
    ``valid_from`` and excludes ``valid_to``, which is NULL while the span lasts. A deleted
    pitch has no span until a later update brings it back; a field whose own latest revision
    is a delete has its loaded value again. Revisions of unknown pitches start no row.
    """
    base, never_revised = split_by_match(pitches.select(*PITCH_KEY, "first_ingested_at", *fields), revisions, PITCH_KEY)
    changes = _changes(revisions, fields)
    bound = revisions.count()
    marked = join_small(base, changes.select(*PITCH_KEY).distinct().withColumn("_revised", F.lit(True)), list(PITCH_KEY), "left", bound_rows=bound)
    untouched = marked.where(F.col("_revised").isNull()).drop("_revised").unionByName(never_revised)
    points = join_small(base, changes, list(PITCH_KEY), bound_rows=bound)
    loaded = marked.where("_revised").drop("_revised").withColumn("_deleted", F.lit(False))
    points = points.unionByName(loaded, allowMissingColumns=True)

    pitch = Window.partitionBy(*PITCH_KEY).orderBy(F.col("revised_at").asc_nulls_first())
    so_far = pitch.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = []
    for f in fields:
        rev = F.last(f"_rev_{f}", ignorenulls=True).over(so_far)
        value = F.when(rev["action"] == "update", rev["new_value"]).otherwise(F.col(f))
        values.append(F.when(~F.col("_deleted"), value).alias(f))
    states = points.select(
        *PITCH_KEY,
        "revised_at",
        "_deleted",
        # Corrections older than the pitch's arrival apply from its arrival on.
        F.greatest("revised_at", "first_ingested_at").alias("valid_from"),
        *values,
    )
    # Of several states from the same moment on, the last one holds.
    states = states.withColumn("_next", F.lead("valid_from").over(pitch))
    states = states.where(~F.coalesce(F.col("_next") == F.col("valid_from"), F.lit(False)))
    state = F.struct("_deleted", *fields)
    changed = states.withColumn("_same", F.coalesce(state.eqNullSafe(F.lag(state).over(pitch)), F.lit(False))).where("NOT _same")
    spans = changed.withColumn("valid_to", F.lead("valid_from").over(pitch)).where("NOT _deleted")

    columns = [*PITCH_KEY, "valid_from", "valid_to", *fields]
    still = untouched.withColumn("valid_from", F.col("first_ingested_at")).withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
    return spans.select(*columns).unionByName(still.select(*columns))


def as_of(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The pitches as they stood at ``moment``: a filter that reaches the scan of the version table."""
    at = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.where(valid).drop("valid_from", "valid_to")
