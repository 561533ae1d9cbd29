"""Expected-result SQL (DuckDB dialect) for the streaming jobs of ``pitchweave.plans.streams``."""

from __future__ import annotations

from pitchweave.plans.feed_sql import REVISED_CTES
from pitchweave.plans.study_sql import cohort_ctes

CORRECTED_TOKEN_MIX_SQL = f"""
WITH {REVISED_CTES},
{cohort_ctes(pitches="p AS (SELECT * FROM revised)")},
cnt AS (SELECT outcome, position, token, count(*) AS count FROM pos GROUP BY ALL)
SELECT outcome, position, token, count, count / sum(count) OVER (PARTITION BY outcome, position) AS rate FROM cnt
"""
