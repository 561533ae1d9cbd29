"""Expected-result SQL (DuckDB dialect) for the jobs of ``pitchweave.plans.effects``."""

from __future__ import annotations

from pitchweave.plans.feed_sql import PA_FACTS_CTE

# Follows the chain from every count for 400 pitches, long after all PAs have ended.
COUNT_VALUES_SQL = f"""
WITH RECURSIVE {PA_FACTS_CTE},
step AS (
  SELECT balls, strikes, game_pk, at_bat_number,
    lead(balls) OVER pa AS next_balls, lead(strikes) OVER pa AS next_strikes
  FROM p WINDOW pa AS (PARTITION BY game_pk, at_bat_number ORDER BY pitch_number)
),
share AS (
  SELECT balls, strikes, next_balls, next_strikes, count(*) / sum(count(*)) OVER (PARTITION BY balls, strikes) AS chance,
    avg(outcome) AS out_share
  FROM step JOIN paf USING (game_pk, at_bat_number) GROUP BY balls, strikes, next_balls, next_strikes
),
walk AS (
  SELECT DISTINCT balls AS b0, strikes AS s0, balls, strikes, 1.0::DOUBLE AS chance, 0 AS n FROM share
  UNION ALL
  SELECT b0, s0, next_balls, next_strikes, sum(w.chance * s.chance), n + 1
  FROM walk w JOIN share s ON w.balls = s.balls AND w.strikes = s.strikes
  WHERE next_balls IS NOT NULL AND n < 400 GROUP BY b0, s0, next_balls, next_strikes, n
)
SELECT b0 AS balls, s0 AS strikes, any_value(pitches) AS pitches,
  coalesce(sum(w.chance * ended.chance * ended.out_share), 0) AS out_probability, sum(w.chance) AS expected_pitches
FROM walk w
JOIN (SELECT balls AS b0, strikes AS s0, count(*) AS pitches FROM p GROUP BY ALL) USING (b0, s0)
LEFT JOIN (SELECT * FROM share WHERE next_balls IS NULL) ended ON w.balls = ended.balls AND w.strikes = ended.strikes
GROUP BY b0, s0
"""

MATCHED_EXTENSION_EFFECT_SQL = f"""
WITH {PA_FACTS_CTE},
two AS (SELECT game_pk, at_bat_number, arg_min(balls, pitch_number) AS balls FROM p WHERE strikes = 2 GROUP BY ALL),
stratum AS (
  SELECT game_year, balls, p_throws, stand,
    count(*) FILTER (WHERE extended_pa_length > 0) AS extended, count(*) FILTER (WHERE extended_pa_length <= 0) AS others,
    avg(outcome) FILTER (WHERE extended_pa_length > 0) AS extended_out_rate,
    avg(outcome) FILTER (WHERE extended_pa_length <= 0) AS other_out_rate
  FROM two JOIN paf USING (game_pk, at_bat_number) GROUP BY ALL
),
every AS (
  SELECT * FROM stratum
  UNION ALL
  SELECT NULL, NULL, NULL, NULL, coalesce(sum(extended), 0)::BIGINT, coalesce(sum(others), 0)::BIGINT,
    sum(extended_out_rate * extended) / sum(extended), sum(other_out_rate * extended) / sum(extended)
  FROM stratum WHERE extended > 0 AND others > 0
)
SELECT *, extended_out_rate - other_out_rate AS difference FROM every
"""

PA_SURVIVAL_CURVE_SQL = f"""
WITH {PA_FACTS_CTE},
length AS (
  SELECT p_throws, last_pitch AS pitches,
    count(*) FILTER (WHERE NOT cut) AS ended, count(*) FILTER (WHERE cut) AS cut_short
  FROM (SELECT *, last_event IS NULL OR last_event LIKE 'caught#_stealing%' ESCAPE '#' OR last_event LIKE 'pickoff%' AS cut FROM paf)
  GROUP BY ALL
),
risk AS (
  SELECT *, (sum(ended + cut_short) OVER (PARTITION BY p_throws ORDER BY pitches DESC))::BIGINT AS at_risk FROM length
)
SELECT p_throws, pitches, at_risk, ended, cut_short,
  product(1 - ended / at_risk) OVER (PARTITION BY p_throws ORDER BY pitches) AS survival
FROM risk
"""

_EARLIER = """
  (SELECT {{'pas': count(*), 'extended': count(*) FILTER (WHERE e.extended), 'outs': count(*) FILTER (WHERE e.extended AND e.outcome = 1)}}
   FROM f e WHERE e.game_date < f.game_date AND {same}) AS {name}"""

PA_HISTORY_FEATURES_SQL = f"""
WITH {PA_FACTS_CTE},
f AS (
  SELECT game_pk, at_bat_number, max_by(p.game_date, p.pitch_number) AS game_date, paf.pitcher, paf.batter,
    extended_pa_length > 0 AS extended, outcome
  FROM paf JOIN p USING (game_pk, at_bat_number) GROUP BY ALL
),
h AS (
  SELECT *,{_EARLIER.format(same="e.pitcher = f.pitcher", name="p")},{_EARLIER.format(same="e.batter = f.batter", name="b")},
  {_EARLIER.format(same="e.pitcher = f.pitcher AND e.batter = f.batter", name="pair")}
  FROM f
)
SELECT game_pk, at_bat_number, game_date, pitcher, batter, extended, outcome,
  p.pas, p.extended, p.outs, b.pas, b.extended, b.outs, pair.pas, pair.extended, pair.outs
FROM h
"""
