"""Expected-result SQL (DuckDB dialect) for the sequence jobs of ``pitchweave.plans.study``.

Each constant states what one job returns over views named after the input tables
(``pitch_log``, ``games``, ...). Tests run them with DuckDB and compare with the
Spark jobs. They are written for clarity, not speed.
"""

from __future__ import annotations

from pitchweave.config import BLOCKED_TYPES, EXCLUDED_DATES, OUT_EVENTS


def _in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_EXCLUDED = " OR ".join(f"game_date BETWEEN DATE '{a}' AND DATE '{b}'" for a, b in EXCLUDED_DATES)
_OUTS = _in_list(OUT_EVENTS)
_BLOCKED = _in_list(BLOCKED_TYPES)

# Each pitch key once: the earliest arrival.
DISTINCT_PITCHES_CTE = """
p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_pk, at_bat_number, pitch_number ORDER BY ingested_at) AS rn
    FROM pitch_log) WHERE rn = 1
)"""

# The study's cohort up to the extension filter, for a given minimum workload.
def cohort_ctes(min_pitches: int = 1000, drop_opening: bool = False, pitches: str = DISTINCT_PITCHES_CTE) -> str:
    drop = "WHERE pitch_number NOT IN (1, 2)" if drop_opening else ""
    return f"""{pitches},
d AS (SELECT * FROM p WHERE game_date IS NOT NULL AND NOT ({_EXCLUDED})),
sp AS (
  SELECT * FROM d
  WINDOW pa AS (PARTITION BY game_date, away_team, home_team, game_pk, at_bat_number)
  QUALIFY min(pitcher) OVER pa = max(pitcher) OVER pa
),
wl AS (SELECT *, count(*) OVER (PARTITION BY pitcher, game_year) AS pitch_count FROM sp),
c0 AS (SELECT * FROM wl WHERE pitch_count >= {min_pitches}),
c AS (SELECT * FROM c0 {drop}),
e AS (
  SELECT *,
    (max_by(pitch_number - (balls + strikes + 1), pitch_number) OVER pa)::INTEGER AS extended_pa_length,
    max_by(coalesce(events, ''), pitch_number) OVER pa AS last_event
  FROM c WINDOW pa AS (PARTITION BY game_date, away_team, home_team, game_pk, at_bat_number)
),
x AS (
  SELECT *,
    CASE WHEN last_event IN ({_OUTS}) THEN 1 ELSE 0 END AS outcome,
    CASE WHEN description = 'foul' AND strikes = 2 THEN 1 ELSE 0 END AS extending_pitch,
    strftime(game_date, '%Y-%m-%d') || '_' || away_team || '_' || home_team || '_' || game_pk || '_' || at_bat_number AS pa_id
  FROM e WHERE extended_pa_length > 0
),
s0 AS (
  SELECT pa_id, batter, pitcher, count(*) AS pitches,
    list(coalesce(pitch_type, 'NA') || '_' || extending_pitch ORDER BY pitch_number) AS tokens,
    outcome
  FROM x GROUP BY game_date, away_team, home_team, game_pk, at_bat_number, pa_id, pitcher, batter, outcome
),
s AS (
  SELECT * FROM s0
  WHERE len(list_filter(tokens, lambda t: regexp_extract(t, '^(.*)_[^_]*$', 1) IN ({_BLOCKED}))) = 0
),
m AS (
  SELECT pa_id, max(outcome) AS outcome, list(batter ORDER BY batter) AS batters,
    flatten(list(tokens ORDER BY batter)) AS tokens
  FROM s GROUP BY pa_id
),
pos AS (
  SELECT pa_id, outcome, generate_subscripts(tokens, 1) AS position, unnest(tokens) AS token FROM m
)"""


EXTENDED_PA_SEQUENCES_SQL = f"""
WITH {cohort_ctes()}
SELECT pa_id, batter, pitcher, pitches, tokens, outcome FROM s
"""

TOKEN_MIX_BY_OUTCOME_SQL = f"""
WITH {cohort_ctes()},
cnt AS (SELECT outcome, position, token, count(*) AS count FROM pos GROUP BY ALL)
SELECT outcome, position::INTEGER AS position, token, count,
  count / sum(count) OVER (PARTITION BY outcome, position) AS rate
FROM cnt
"""

POSITION_TOKENS_SQL = f"""
WITH {cohort_ctes()}
SELECT pa_id, position::INTEGER AS position, token, position || '_' || token AS feature, outcome FROM pos
"""

READ_PITCHES_EXCLUDING_DATES_SQL = f"""
WITH {DISTINCT_PITCHES_CTE}
SELECT game_pk, at_bat_number, pitch_number, game_date, pitcher FROM p
WHERE game_date IS NOT NULL AND NOT ({_EXCLUDED})
"""

SINGLE_PITCHER_PAS_SQL = f"""
WITH {DISTINCT_PITCHES_CTE}
SELECT game_pk, game_date, away_team, home_team, at_bat_number, count(*) AS pitches,
  count(DISTINCT pitcher) AS pitchers, count(DISTINCT pitcher) = 1 AS kept
FROM p WHERE game_date IS NOT NULL AND NOT ({_EXCLUDED})
GROUP BY ALL
"""

PITCHER_SEASON_WORKLOAD_SQL = f"""
WITH {cohort_ctes()}
SELECT pitcher, game_year, count(*) AS pitch_count, count(*) >= 1000 AS qualified FROM sp GROUP BY ALL
"""

EXTENDED_PITCH_TABLE_SQL = f"""
WITH {cohort_ctes()}
SELECT pa_id || '_' || pitch_number AS pitch_id, pa_id, pitcher, batter, pitch_number, pitch_type,
  pitch_count, extended_pa_length, outcome, extending_pitch
FROM x
"""

BLOCKED_SEQUENCES_SQL = f"""
WITH {cohort_ctes()}
SELECT pa_id, batter,
  list_sort(list_distinct(list_filter(list_transform(tokens, lambda t: regexp_extract(t, '^(.*)_[^_]*$', 1)),
    lambda y: y IN ({_BLOCKED})))) AS blocked_types
FROM s0
WHERE len(list_filter(tokens, lambda t: regexp_extract(t, '^(.*)_[^_]*$', 1) IN ({_BLOCKED}))) > 0
"""

BATTER_CHANGE_SEQUENCES_SQL = f"""
WITH {cohort_ctes()}
SELECT pa_id, batters, tokens, len(tokens)::BIGINT AS pitches FROM m WHERE len(batters) > 1
"""

DROP_OPENING_PITCHES_SQL = f"""
WITH {cohort_ctes(drop_opening=True)}
SELECT pa_id, batter, pitcher, pitches, tokens, outcome FROM s
"""

TOKEN_TRANSITIONS_SQL = f"""
WITH {cohort_ctes()},
pairs AS (
  SELECT a.outcome, a.token, b.token AS next_token
  FROM pos a JOIN pos b ON a.pa_id = b.pa_id AND b.position = a.position + 1
),
cnt AS (SELECT outcome, token, next_token, count(*) AS count FROM pairs GROUP BY ALL)
SELECT *, count / sum(count) OVER (PARTITION BY outcome, token) AS share FROM cnt
"""

DROP_EARLY_EXTENDING_TOKENS_SQL = f"""
WITH {cohort_ctes()}
SELECT pa_id, min(position)::INTEGER AS first_position, arg_min(token, position) AS token
FROM pos WHERE position <= 2 AND token LIKE '%\\_1' ESCAPE '\\'
GROUP BY pa_id
"""

FILTER_PITCHERS_SQL = f"""
WITH {cohort_ctes(min_pitches=0)},
top3 AS (
  SELECT pitcher FROM (SELECT pitcher, count(*) AS n FROM p GROUP BY pitcher)
  ORDER BY n DESC, pitcher ASC LIMIT 3
)
SELECT pa_id, batter, pitcher, pitches, tokens, outcome FROM s WHERE pitcher IN (SELECT pitcher FROM top3)
"""

PITCHER_SEQUENCE_DIVERSITY_SQL = f"""
WITH {cohort_ctes(min_pitches=0)}
SELECT pitcher, count(*) AS sequences, count(DISTINCT tokens) AS distinct_sequences, max(pitches) AS longest
FROM s GROUP BY pitcher
"""

TOP_SEQUENCES_BY_PITCHER_SQL = f"""
WITH {cohort_ctes()},
sc AS (SELECT pitcher, array_to_string(tokens, ' ') AS sequence, count(*) AS count FROM s GROUP BY ALL),
rk AS (SELECT *, (row_number() OVER (PARTITION BY pitcher ORDER BY count DESC, sequence ASC))::INTEGER AS rank FROM sc)
SELECT pitcher, rank, sequence, count FROM rk WHERE rank <= 5
"""

PITCH_TRIGRAM_OUTCOMES_SQL = f"""
WITH {cohort_ctes()},
g AS (
  SELECT a.pa_id, a.outcome, a.token || ' ' || b.token || ' ' || c.token AS pattern
  FROM pos a
  JOIN pos b ON a.pa_id = b.pa_id AND b.position = a.position + 1
  JOIN pos c ON a.pa_id = c.pa_id AND c.position = a.position + 2
),
per AS (SELECT pa_id, pattern, max(outcome) AS outcome, count(*) AS k FROM g GROUP BY pa_id, pattern)
SELECT pattern, count(*) AS pas, sum(k)::BIGINT AS occurrences, sum(outcome)::BIGINT AS outs, avg(outcome) AS out_rate
FROM per GROUP BY pattern
"""
