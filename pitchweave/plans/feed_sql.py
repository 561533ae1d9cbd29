"""Expected-result SQL (DuckDB dialect) for the feed jobs of ``pitchweave.plans.feed``."""

from __future__ import annotations

from pitchweave.config import EXCLUDED_DATES, OUT_EVENTS
from pitchweave.plans.study_sql import DISTINCT_PITCHES_CTE, _in_list

_OUTS = _in_list(OUT_EVENTS)
_EXCLUDED = " OR ".join(f"game_date BETWEEN DATE '{a}' AND DATE '{b}'" for a, b in EXCLUDED_DATES)

_VALID = """
  balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2
  AND pitch_number >= 1 AND at_bat_number >= 1
  AND game_year = year(game_date) AND away_team <> home_team"""

# One row per PA (game_pk, at_bat_number) with its last pitch's facts.
PA_FACTS_CTE = f"""{DISTINCT_PITCHES_CTE},
pa AS (
  SELECT game_pk, at_bat_number,
    max(pitch_number) AS last_pitch,
    (max_by(pitch_number - (balls + strikes + 1), pitch_number))::INTEGER AS extended_pa_length,
    max_by(coalesce(events, '\\u0000'), pitch_number) AS ev,
    max_by(pitcher, pitch_number) AS pitcher, max_by(batter, pitch_number) AS batter,
    max_by(p_throws, pitch_number) AS p_throws, max_by(stand, pitch_number) AS stand,
    max_by(game_year, pitch_number) AS game_year,
    count(*) FILTER (WHERE description = 'foul' AND strikes = 2) AS flagged_fouls
  FROM p GROUP BY game_pk, at_bat_number
),
paf AS (
  SELECT *, nullif(ev, '\\u0000') AS last_event, CASE WHEN ev IN ({_OUTS}) THEN 1 ELSE 0 END AS outcome FROM pa
)"""

LOAD_PITCH_LOG_SQL = f"""
WITH v AS (SELECT * FROM pitch_log WHERE {_VALID}),
r AS (SELECT *, row_number() OVER (PARTITION BY game_pk, at_bat_number, pitch_number ORDER BY ingested_at) AS rn,
        min(ingested_at) OVER (PARTITION BY game_pk, at_bat_number, pitch_number) AS first_ingested_at FROM v)
SELECT game_pk, at_bat_number, pitch_number, game_date, game_year, away_team, home_team, pitcher, batter,
  balls, strikes, pitch_type, description, events, first_ingested_at
FROM r WHERE rn = 1
"""

QUARANTINE_PITCH_ROWS_SQL = """
SELECT game_pk, at_bat_number, pitch_number, ingested_at,
  CASE
    WHEN NOT coalesce(balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2, false) THEN 'bad_count'
    WHEN NOT coalesce(pitch_number >= 1 AND at_bat_number >= 1, false) THEN 'bad_number'
    WHEN NOT coalesce(game_year = year(game_date), false) THEN 'bad_date'
    WHEN NOT coalesce(away_team <> home_team, false) THEN 'bad_team'
  END AS rule
FROM pitch_log
WHERE NOT coalesce(balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2 AND pitch_number >= 1 AND at_bat_number >= 1
  AND game_year = year(game_date) AND away_team <> home_team, false)
"""

REVISED_CTES = f"""
clean AS ({LOAD_PITCH_LOG_SQL}),
rv AS (SELECT DISTINCT ON (revision_id) * FROM pitch_revisions),
lastall AS (
  SELECT game_pk, at_bat_number, pitch_number, count(*) AS revisions,
    arg_max(action, (revised_at, revision_id)) AS last_action
  FROM rv GROUP BY ALL
),
lastf AS (
  SELECT game_pk, at_bat_number, pitch_number, field,
    arg_max(action, (revised_at, revision_id)) AS action,
    arg_max(coalesce(new_value, '\\u0000'), (revised_at, revision_id)) AS nv
  FROM rv GROUP BY ALL
),
revised AS (
  SELECT c.* REPLACE (
      CASE WHEN pt.action = 'update' THEN nullif(pt.nv, '\\u0000') ELSE c.pitch_type END AS pitch_type,
      CASE WHEN de.action = 'update' THEN nullif(de.nv, '\\u0000') ELSE c.description END AS description,
      CASE WHEN ev.action = 'update' THEN nullif(ev.nv, '\\u0000') ELSE c.events END AS events),
    coalesce(la.revisions, 0) AS revisions
  FROM clean c
  LEFT JOIN lastall la USING (game_pk, at_bat_number, pitch_number)
  LEFT JOIN (SELECT * FROM lastf WHERE field = 'pitch_type') pt USING (game_pk, at_bat_number, pitch_number)
  LEFT JOIN (SELECT * FROM lastf WHERE field = 'description') de USING (game_pk, at_bat_number, pitch_number)
  LEFT JOIN (SELECT * FROM lastf WHERE field = 'events') ev USING (game_pk, at_bat_number, pitch_number)
  WHERE coalesce(la.last_action, '') <> 'delete'
)"""

APPLY_PITCH_REVISIONS_SQL = f"""
WITH {REVISED_CTES}
SELECT game_pk, at_bat_number, pitch_number, pitch_type, description, events, revisions FROM revised
"""

# The state of every revised pitch is worked out anew at each moment at which it may change.
PITCH_VERSIONS_SQL = f"""
WITH clean AS ({LOAD_PITCH_LOG_SQL}),
rv AS (
  SELECT DISTINCT ON (r.revision_id) r.*, greatest(r.revised_at, c.first_ingested_at) AS moment
  FROM pitch_revisions r JOIN clean c USING (game_pk, at_bat_number, pitch_number)
),
moments AS (
  SELECT game_pk, at_bat_number, pitch_number, first_ingested_at AS moment FROM clean
  UNION SELECT game_pk, at_bat_number, pitch_number, moment FROM rv
),
known AS (
  SELECT m.*, r.field, r.action, r.new_value, r.revised_at, r.revision_id
  FROM moments m LEFT JOIN rv r
    ON r.game_pk = m.game_pk AND r.at_bat_number = m.at_bat_number AND r.pitch_number = m.pitch_number
    AND r.moment <= m.moment
),
latest AS (
  SELECT game_pk, at_bat_number, pitch_number, moment,
    coalesce(arg_max(action, (revised_at, revision_id)), '') <> 'delete' AS present,
    arg_max({{'a': action, 'v': new_value}}, (revised_at, revision_id)) FILTER (WHERE field = 'pitch_type') AS pt,
    arg_max({{'a': action, 'v': new_value}}, (revised_at, revision_id)) FILTER (WHERE field = 'description') AS de,
    arg_max({{'a': action, 'v': new_value}}, (revised_at, revision_id)) FILTER (WHERE field = 'events') AS ev
  FROM known GROUP BY ALL
),
states AS (
  SELECT l.game_pk, l.at_bat_number, l.pitch_number, l.moment, l.present,
    CASE WHEN pt.a = 'update' THEN pt.v ELSE c.pitch_type END AS pitch_type,
    CASE WHEN de.a = 'update' THEN de.v ELSE c.description END AS description,
    CASE WHEN ev.a = 'update' THEN ev.v ELSE c.events END AS events
  FROM latest l JOIN clean c USING (game_pk, at_bat_number, pitch_number)
),
steps AS (
  SELECT *, row(present, pitch_type, description, events) AS state,
    lag(row(present, pitch_type, description, events)) OVER w AS before,
    lead(moment) OVER w AS until
  FROM states WINDOW w AS (PARTITION BY game_pk, at_bat_number, pitch_number ORDER BY moment)
),
runs AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR state IS DISTINCT FROM before)
    OVER (PARTITION BY game_pk, at_bat_number, pitch_number ORDER BY moment) AS run
  FROM steps
)
SELECT game_pk, at_bat_number, pitch_number, min(moment) AS valid_from,
  nullif(arg_max(coalesce(until, TIMESTAMP '9999-01-01'), moment), TIMESTAMP '9999-01-01') AS valid_to,
  pitch_type, description, events
FROM runs WHERE present GROUP BY game_pk, at_bat_number, pitch_number, run, pitch_type, description, events
"""

PITCHER_REPERTOIRE_SQL = f"""
WITH {REVISED_CTES},
cnt AS (SELECT pitcher, game_year, pitch_type, count(*) AS count FROM revised GROUP BY ALL)
SELECT *, count / sum(count) OVER (PARTITION BY pitcher, game_year) AS share FROM cnt
"""

REVISION_CONFLICTS_SQL = """
WITH l AS (
  SELECT *, max(revised_at) OVER (PARTITION BY game_pk, at_bat_number, pitch_number, field) AS latest
  FROM pitch_revisions
)
SELECT game_pk, at_bat_number, pitch_number, field, count(*) AS tied,
  count(DISTINCT (action, coalesce(new_value, '\\u0000'))) AS "values"
FROM l WHERE revised_at = latest GROUP BY ALL HAVING count(*) >= 2
"""

LOAD_GAMES_SQL = """
SELECT * FROM games
WHERE coalesce(home_team <> away_team AND game_year = year(game_date)
  AND ((home_score IS NULL AND away_score IS NULL) OR (home_score >= 0 AND away_score >= 0)), false)
"""

LOAD_PLAYERS_SQL = """
SELECT player_id, concat_ws(' ', name_first, name_last) AS full_name, throws, bats, birth_date, debut_year,
  primary_position
FROM players WHERE throws IN ('L', 'R')
"""

DUPLICATE_PITCH_AUDIT_SQL = """
SELECT game_pk, at_bat_number, pitch_number, count(*) AS copies, count(DISTINCT ingested_at) AS distinct_arrivals,
  count(DISTINCT (game_date, game_year, game_type, away_team, home_team, pitcher, batter, inning, inning_topbot,
    outs_when_up, balls, strikes, pitch_type, release_speed, plate_x, plate_z, zone, stand, p_throws, description,
    events, des)) > 1 AS conflicting
FROM pitch_log GROUP BY ALL HAVING count(*) > 1
"""

PA_GAP_AUDIT_SQL = f"""
WITH {DISTINCT_PITCHES_CTE},
g AS (
  SELECT game_pk, at_bat_number, count(DISTINCT pitch_number) AS n_pitches, max(pitch_number) AS max_pitch,
    min(pitch_number) AS mn, count(DISTINCT pitch_number) FILTER (WHERE pitch_number >= 1) AS inr
  FROM p GROUP BY ALL
)
SELECT game_pk, at_bat_number, n_pitches, max_pitch, (greatest(max_pitch, 0) - inr)::BIGINT AS missing
FROM g WHERE max_pitch <> n_pitches OR mn <> 1
"""

LATE_ARRIVAL_AUDIT_SQL = """
WITH k AS (
  SELECT game_pk, at_bat_number, pitch_number, arg_min(game_year, ingested_at) AS game_year,
    arg_min(game_date, ingested_at) AS game_date, min(ingested_at) AS first_in
  FROM pitch_log GROUP BY ALL
)
SELECT game_year, datediff('day', game_date, first_in::DATE)::INTEGER AS days_late, count(*) AS pitches
FROM k GROUP BY ALL
"""

GAME_COVERAGE_SQL = f"""
WITH {DISTINCT_PITCHES_CTE},
ps AS (SELECT game_pk, count(*) AS pitches, count(DISTINCT at_bat_number) AS pas FROM p GROUP BY game_pk)
SELECT coalesce(g.game_pk, ps.game_pk) AS game_pk, g.game_pk IS NOT NULL AS in_schedule, g.status,
  coalesce(ps.pitches, 0) AS pitches, coalesce(ps.pas, 0) AS pas
FROM games g FULL OUTER JOIN ps ON g.game_pk = ps.game_pk
"""

GAME_HEADER_MISMATCH_SQL = f"""
WITH {DISTINCT_PITCHES_CTE}
SELECT p.game_pk, count(*) AS pitches,
  count(*) FILTER (WHERE p.game_date IS DISTINCT FROM g.game_date OR p.away_team IS DISTINCT FROM g.away_team
    OR p.home_team IS DISTINCT FROM g.home_team) AS mismatched
FROM p JOIN games g USING (game_pk)
GROUP BY p.game_pk
HAVING mismatched > 0
"""

PITCHES_BY_GAME_TYPE_SQL = f"""
WITH {PA_FACTS_CTE},
pc AS (
  SELECT p.game_year, g.game_type, count(*) AS pitches,
    count(*) FILTER (WHERE coalesce({_EXCLUDED.replace('game_date', 'p.game_date')}, false)) AS excluded
  FROM p LEFT JOIN games g USING (game_pk) GROUP BY ALL
),
ec AS (
  SELECT paf.game_year, g.game_type, count(*) AS extended_pas
  FROM paf LEFT JOIN games g USING (game_pk) WHERE extended_pa_length > 0 GROUP BY ALL
)
SELECT pc.game_year, pc.game_type, pitches, excluded, coalesce(extended_pas, 0) AS extended_pas
FROM pc LEFT JOIN ec ON pc.game_year = ec.game_year AND pc.game_type IS NOT DISTINCT FROM ec.game_type
"""

EXCLUDED_DATE_AUDIT_SQL = f"""
WITH {DISTINCT_PITCHES_CTE},
r AS (SELECT * FROM (VALUES {", ".join(f"(DATE '{a}', DATE '{b}')" for a, b in EXCLUDED_DATES)}) t(range_start, range_end))
SELECT r.range_start, r.range_end, count(p.game_pk) AS pitches, count(DISTINCT p.game_pk) AS games
FROM r LEFT JOIN p ON p.game_date BETWEEN r.range_start AND r.range_end
GROUP BY ALL
"""

PITCH_TYPE_SHARES_SQL = f"""
WITH {DISTINCT_PITCHES_CTE},
c AS (SELECT pitch_type, count(*) AS count FROM p WHERE pitch_type IS NOT NULL GROUP BY ALL)
SELECT pitch_type, count, count / sum(count) OVER () AS rate FROM c
"""

TWO_STRIKE_FOUL_RATE_BY_PITCH_TYPE_SQL = f"""
WITH {DISTINCT_PITCHES_CTE}
SELECT pitch_type, count(*) AS pitches, count(*) FILTER (WHERE description = 'foul') AS fouls,
  count(*) FILTER (WHERE description = 'foul') / count(*) AS foul_rate
FROM p WHERE strikes = 2 GROUP BY ALL
"""

PA_EXTENSION_LENGTH_SQL = f"""
WITH {PA_FACTS_CTE}
SELECT game_pk, at_bat_number, last_pitch, extended_pa_length FROM paf
"""

PA_OUTCOME_LABELS_SQL = f"""
WITH {PA_FACTS_CTE}
SELECT game_pk, at_bat_number, last_event, outcome FROM paf
"""

EXTENSION_VS_FLAGGED_FOULS_SQL = f"""
WITH {DISTINCT_PITCHES_CTE},
g AS (
  SELECT game_pk, at_bat_number,
    (max_by(pitch_number - (balls + strikes + 1), pitch_number))::INTEGER AS extended_pa_length,
    count(*) FILTER (WHERE description = 'foul' AND strikes = 2) AS flagged_fouls,
    count(*) FILTER (WHERE strikes = 2 AND starts_with(description, 'foul') AND description <> 'foul') AS two_strike_other
  FROM p GROUP BY ALL
)
SELECT *, extended_pa_length = flagged_fouls AS agree FROM g
"""

OUT_RATE_BY_EXTENSION_LENGTH_SQL = f"""
WITH {PA_FACTS_CTE}
SELECT extended_pa_length, count(*) AS pas, avg(outcome) AS out_rate FROM paf GROUP BY ALL
"""

HANDEDNESS_EXTENSION_RATES_SQL = f"""
WITH {PA_FACTS_CTE}
SELECT p_throws, stand, count(*) AS pas, count(*) FILTER (WHERE extended_pa_length > 0) AS extended,
  (count(*) FILTER (WHERE extended_pa_length > 0)) / count(*) AS extended_share, avg(outcome) AS out_rate
FROM paf GROUP BY ALL
"""

BATTER_EXTENSION_PROFILE_SQL = f"""
WITH {PA_FACTS_CTE},
b AS (
  SELECT batter, count(*) AS pas, count(*) FILTER (WHERE extended_pa_length > 0) AS extended,
    sum(flagged_fouls)::BIGINT AS flagged_fouls, avg(outcome) FILTER (WHERE extended_pa_length > 0) AS extended_out_rate
  FROM paf GROUP BY batter
)
SELECT b.batter, concat_ws(' ', pl.name_first, pl.name_last) AS name, pas, extended, flagged_fouls, extended_out_rate
FROM b LEFT JOIN players pl ON pl.player_id = b.batter
"""

EXTENSION_RATE_BY_PITCHER_SEASON_SQL = f"""
WITH {DISTINCT_PITCHES_CTE},
d AS (SELECT * FROM p WHERE game_date IS NOT NULL AND NOT ({_EXCLUDED})),
sp AS (
  SELECT * FROM d
  WINDOW pa AS (PARTITION BY game_date, away_team, home_team, game_pk, at_bat_number)
  QUALIFY min(pitcher) OVER pa = max(pitcher) OVER pa
),
pa AS (
  SELECT max(pitcher) AS pitcher, max(game_year) AS game_year,
    max_by(pitch_number - (balls + strikes + 1), pitch_number) > 0 AS ext,
    CASE WHEN max_by(coalesce(events, ''), pitch_number) IN ({_OUTS}) THEN 1 ELSE 0 END AS outc
  FROM sp GROUP BY game_date, away_team, home_team, game_pk, at_bat_number
)
SELECT pitcher, game_year, count(*) AS pas, count(*) FILTER (WHERE ext) AS extended,
  (count(*) FILTER (WHERE ext)) / count(*) AS extended_share, avg(outc) FILTER (WHERE ext) AS extended_out_rate
FROM pa GROUP BY ALL
"""

FIRST_TWO_STRIKE_FOUL_PROFILE_SQL = f"""
WITH {DISTINCT_PITCHES_CTE},
pa AS (
  SELECT game_pk, at_bat_number,
    arg_min(balls, pitch_number) FILTER (WHERE description = 'foul' AND strikes = 2) AS fb,
    arg_min(coalesce(pitch_type, '\\u0000'), pitch_number) FILTER (WHERE description = 'foul' AND strikes = 2) AS ft,
    count(*) FILTER (WHERE description = 'foul' AND strikes = 2) AS nf,
    max_by(pitch_number - (balls + strikes + 1), pitch_number) > 0 AS ext,
    CASE WHEN max_by(coalesce(events, ''), pitch_number) IN ({_OUTS}) THEN 1 ELSE 0 END AS outc
  FROM p GROUP BY ALL
)
SELECT fb AS balls, nullif(ft, '\\u0000') AS pitch_type, count(*) AS pas, count(*) FILTER (WHERE ext) AS extended,
  avg(outc) AS out_rate
FROM pa WHERE nf > 0 GROUP BY ALL
"""

PITCH_LOCATION_EXTENSION_SQL = f"""
WITH {DISTINCT_PITCHES_CTE},
l AS (
  SELECT *,
    max_by(pitch_number - (balls + strikes + 1), pitch_number) OVER (PARTITION BY game_pk, at_bat_number) > 0 AS ext,
    CASE WHEN max_by(coalesce(events, ''), pitch_number) OVER (PARTITION BY game_pk, at_bat_number) IN ({_OUTS})
      THEN 1 ELSE 0 END AS outc
  FROM p
),
f AS (SELECT * FROM l WHERE description = 'foul' AND strikes = 2),
pz AS (
  SELECT game_pk, at_bat_number, zone, count(*) AS nf, bool_or(ext) AS ext, max(outc) AS outc,
    sum(plate_x) AS sx, count(plate_x) AS nx, sum(plate_z) AS sz, count(plate_z) AS nz
  FROM f GROUP BY game_pk, at_bat_number, zone
)
SELECT zone, coalesce(zone BETWEEN 1 AND 9, false) AS in_strike_zone, sum(nf)::BIGINT AS fouls, count(*) AS pas,
  count(*) FILTER (WHERE ext) AS extended_pas, avg(outc) AS out_rate,
  avg(outc) FILTER (WHERE ext) AS extended_out_rate,
  CASE WHEN sum(nx) > 0 THEN sum(sx) / sum(nx) END AS mean_plate_x,
  CASE WHEN sum(nz) > 0 THEN sum(sz) / sum(nz) END AS mean_plate_z
FROM pz GROUP BY zone
"""

FOUL_BATTLE_PITCH_SPEED_SQL = f"""
WITH {DISTINCT_PITCHES_CTE},
t AS (
  SELECT *,
    row_number() OVER (PARTITION BY game_pk, at_bat_number ORDER BY pitch_number) AS battle_pitch,
    first_value(release_speed) OVER (PARTITION BY game_pk, at_bat_number ORDER BY pitch_number
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_speed,
    count(*) FILTER (WHERE description = 'foul') OVER (PARTITION BY game_pk, at_bat_number) AS nf
  FROM p WHERE strikes = 2
)
SELECT pitcher, game_year, battle_pitch::INTEGER AS battle_pitch, count(*) AS pas,
  count(*) FILTER (WHERE description = 'foul') AS fouls,
  avg(release_speed) AS mean_release_speed, avg(release_speed - first_speed) AS mean_speed_change
FROM t WHERE nf > 0 GROUP BY ALL
"""

BATTER_FOUL_BATTLE_OUTCOMES_SQL = f"""
WITH {PA_FACTS_CTE}
SELECT batter, flagged_fouls::INTEGER AS two_strike_fouls, count(*) AS pas,
  count(*) FILTER (WHERE last_event IN ('single', 'double', 'triple', 'home_run')) AS hits,
  count(*) FILTER (WHERE last_event IN ('walk', 'intent_walk')) AS walks,
  count(*) FILTER (WHERE last_event IN ('strikeout', 'strikeout_double_play')) AS strikeouts,
  count(*) FILTER (WHERE last_event IN ({_OUTS}) AND last_event NOT IN ('strikeout', 'strikeout_double_play'))
    AS other_outs,
  avg(outcome) AS out_rate
FROM paf GROUP BY ALL
"""

EXTENSION_BY_PITCHER_GAME_LOAD_SQL = f"""
WITH {PA_FACTS_CTE},
thrown AS (SELECT game_pk, at_bat_number, pitcher, count(*) AS n FROM p WHERE pitcher IS NOT NULL GROUP BY ALL),
loads AS (
  SELECT game_pk, at_bat_number, pitcher,
    coalesce(sum(n) OVER (PARTITION BY game_pk, pitcher ORDER BY at_bat_number
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM thrown
)
SELECT (before // 15 * 15)::INTEGER AS pitches_before, count(*) AS pas,
  count(*) FILTER (WHERE extended_pa_length > 0) AS extended,
  avg(CASE WHEN extended_pa_length > 0 THEN 1 ELSE 0 END) AS extended_share,
  avg(outcome) AS out_rate, avg(outcome) FILTER (WHERE extended_pa_length > 0) AS extended_out_rate
FROM paf JOIN loads USING (game_pk, at_bat_number, pitcher) GROUP BY ALL
"""
