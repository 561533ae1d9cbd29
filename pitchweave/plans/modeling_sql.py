"""Expected-result SQL (DuckDB dialect) for the encoding and report jobs of ``pitchweave.plans.modeling``."""

from __future__ import annotations

from pitchweave.plans.study_sql import cohort_ctes

_TYPE = "regexp_extract({x}, '^(.*)_[^_]*$', 1)"

# Vocabulary (every observed type with both flags, code-point order), and the encoded rows.
ENCODED_CTES = f"""{cohort_ctes()},
obs AS (SELECT DISTINCT token FROM pos),
types AS (SELECT DISTINCT {_TYPE.format(x='token')} AS pitch_type FROM obs),
v0 AS (SELECT pitch_type || '_' || flag AS token, pitch_type, flag FROM types, (VALUES (0), (1)) fl(flag)),
v AS (SELECT *, (row_number() OVER (ORDER BY token) - 1)::INTEGER AS token_index FROM v0),
vl AS (SELECT list(token ORDER BY token) AS toks, count(*)::INTEGER AS f,
  (SELECT max(len(tokens)) FROM m)::INTEGER AS t FROM v),
e0 AS (
  SELECT m.pa_id, m.outcome, len(m.tokens)::INTEGER AS length, m.tokens,
    list_transform(range(len(m.tokens)), lambda i: (i * vl.f + list_position(vl.toks, m.tokens[i + 1]) - 1)::INTEGER)
      AS active
  FROM m, vl
),
enc AS (
  SELECT * FROM e0
  WHERE NOT (coalesce(tokens[1] LIKE '%\\_1' ESCAPE '\\', false) OR coalesce(tokens[2] LIKE '%\\_1' ESCAPE '\\', false))
),
sc0 AS (
  SELECT pa_id, outcome AS label, length, tokens,
    len(list_filter(tokens, lambda x: {_TYPE.format(x='x')} NOT IN ('FF', 'SI'))) / len(tokens) AS score
  FROM enc
),
sc AS (
  SELECT *, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction,
    CASE WHEN label = 1 AND score > 0.5 THEN 'TP' WHEN label = 0 AND score <= 0.5 THEN 'TN'
         WHEN label = 0 THEN 'FP' ELSE 'FN' END AS cell
  FROM sc0
),
bylen AS (
  SELECT length,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM sc GROUP BY length
),
prates AS (
  SELECT cell, position, token, count, count / sum(count) OVER (PARTITION BY cell, position) AS rate
  FROM (
    SELECT cell, position, token, count(*) AS count FROM (
      SELECT cell, generate_subscripts(tokens, 1)::INTEGER AS position, unnest(tokens) AS token FROM sc
    ) GROUP BY ALL
  )
)"""


def _lengths(lo: str, hi: str) -> str:
    return f"(SELECT range::INTEGER AS length FROM range({lo}, {hi} + 1))"


SEQUENCE_VOCABULARY_SQL = f"""
WITH {ENCODED_CTES}
SELECT token, token_index, pitch_type, flag::INTEGER AS flag, token IN (SELECT token FROM obs) AS observed,
  (SELECT f FROM vl) AS f, (SELECT t FROM vl) AS t
FROM v
"""

FEATURE_GRID_SQL = f"""
WITH {ENCODED_CTES},
g AS (SELECT v.token, v.token_index, p.range::INTEGER AS position FROM v, range(1, (SELECT t FROM vl) + 1) p)
SELECT position || '_' || token AS feature, ((position - 1) * (SELECT f FROM vl) + token_index)::INTEGER AS feature_index,
  position, token,
  EXISTS (SELECT 1 FROM pos WHERE pos.position = g.position AND pos.token = g.token) AS observed
FROM g
"""

ENCODE_SEQUENCES_SQL = f"""
WITH {ENCODED_CTES}
SELECT pa_id, outcome, length, active FROM enc
"""

DECODE_FEATURES_ROUNDTRIP_SQL = f"""
WITH {ENCODED_CTES},
dec AS (SELECT pa_id, tokens, list_transform(active, lambda a: vl.toks[a % vl.f + 1]) AS decoded FROM enc, vl)
SELECT pa_id, decoded AS tokens, decoded = tokens AS same FROM dec
"""

SEQUENCE_TENSOR_SQL = f"""
WITH {ENCODED_CTES}
SELECT pa_id, outcome AS label,
  list_transform(range(vl.f), lambda fi: list_transform(range(vl.t),
    lambda ti: (CASE WHEN list_contains(active, (ti * vl.f + fi)::INTEGER) THEN 1.0 ELSE 0.0 END)::FLOAT)) AS x
FROM enc, vl
"""

SPREAD_POSITIONS_SQL = f"""
WITH {ENCODED_CTES}
SELECT pa_id, outcome, list_transform(range(1, vl.t + 1), lambda i: tokens[i]) AS pitch_slots FROM enc, vl
"""

COLLAPSE_FLAGS_SQL = f"""
WITH {ENCODED_CTES}
SELECT pa_id, outcome,
  list_transform(range(len(tokens)), lambda i: (i + 1) || '_' || {_TYPE.format(x='tokens[i + 1]')}) AS type_features
FROM enc
"""

DROP_MULTI_HOT_SQL = f"""
WITH {ENCODED_CTES}
SELECT pa_id, outcome, length, active FROM enc, vl
WHERE len(list_distinct(list_transform(active, lambda a: a // vl.f))) = len(active)
"""

FIXED_SCORER_PREDICTIONS_SQL = f"""
WITH {ENCODED_CTES}
SELECT pa_id, label, length, score, prediction, cell FROM sc
"""

SCORE_LOG_LOSS_PRECISION_SQL = f"""
WITH {ENCODED_CTES},
clipped AS (SELECT label, prediction, least(greatest(score, 1e-7), 1 - 1e-7) AS s FROM sc)
SELECT count(*) AS rows, avg(-(label * ln(s) + (1 - label) * ln(1 - s))) AS loss,
  (count(*) FILTER (WHERE label = 1 AND prediction = 1))
    / nullif(count(*) FILTER (WHERE prediction = 1), 0)::DOUBLE AS precision
FROM clipped
"""

CONFUSION_MATRIX_SQL = f"""
WITH {ENCODED_CTES}
SELECT k.label, k.prediction, count(sc.pa_id) AS count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) k(label, prediction)
LEFT JOIN sc ON sc.label = k.label AND sc.prediction = k.prediction
GROUP BY ALL
"""

CONFUSION_BY_LENGTH_SQL = f"""
WITH {ENCODED_CTES}
SELECT l.length, coalesce(tn, 0) AS tn, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn, coalesce(tp, 0) AS tp
FROM {_lengths('1', '(SELECT t FROM vl)')} l LEFT JOIN bylen USING (length)
"""

RATES_BY_LENGTH_SQL = f"""
WITH {ENCODED_CTES},
b AS (
  SELECT l.length, coalesce(tn, 0) AS tn, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn, coalesce(tp, 0) AS tp
  FROM {_lengths('4', '14')} l LEFT JOIN bylen USING (length)
)
SELECT length,
  round_even(tp / nullif(tp + fn, 0)::DOUBLE, 4) AS tpr,
  round_even(tn / nullif(tn + fp, 0)::DOUBLE, 4) AS tnr,
  round_even(fp / nullif(tn + fp, 0)::DOUBLE, 4) AS fpr,
  round_even(fn / nullif(tp + fn, 0)::DOUBLE, 4) AS fnr
FROM b
"""

CUMULATIVE_CONFUSION_SQL = f"""
WITH {ENCODED_CTES},
b AS (
  SELECT l.length, coalesce(tn, 0) AS tn, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn, coalesce(tp, 0) AS tp
  FROM {_lengths('4', '18')} l LEFT JOIN bylen USING (length)
)
SELECT length,
  (sum(tn) OVER w)::BIGINT AS tn, (sum(fp) OVER w)::BIGINT AS fp,
  (sum(fn) OVER w)::BIGINT AS fn, (sum(tp) OVER w)::BIGINT AS tp
FROM b WINDOW w AS (ORDER BY length ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

POSITION_RATES_SQL = f"""
WITH {ENCODED_CTES}
SELECT cell, position, token, count, rate FROM prates
"""

RANKED_RATE_REPORT_SQL = f"""
WITH {ENCODED_CTES},
g AS (
  SELECT c.cell, v.token, p.range::INTEGER AS position
  FROM (VALUES ('TP'), ('TN'), ('FP'), ('FN')) c(cell), v, range(1, (SELECT t FROM vl) + 1) p
),
full_ AS (
  SELECT g.cell, g.token, g.position, coalesce(r.count, 0) AS count, coalesce(r.rate, 0.0) AS rate
  FROM g LEFT JOIN prates r USING (cell, token, position)
),
k AS (
  SELECT cell, token, max(rate) FILTER (WHERE position = 3) AS kr, min(position) FILTER (WHERE count > 0) AS fp_
  FROM full_ GROUP BY ALL
),
rk AS (
  SELECT cell, token,
    (row_number() OVER (PARTITION BY cell ORDER BY coalesce(kr, 0.0) DESC, fp_ ASC NULLS LAST, token ASC))::INTEGER AS rank
  FROM k
)
SELECT cell, token, position, rank, count, rate FROM full_ JOIN rk USING (cell, token)
"""

SEQUENCE_COUNTS_SQL = f"""
WITH {ENCODED_CTES},
seqc AS (SELECT cell, array_to_string(tokens, ' ') AS sequence, count(*) AS count FROM sc
      WHERE cell IN ('TP', 'TN') GROUP BY ALL)
SELECT cell, sequence, count,
  (row_number() OVER (PARTITION BY cell ORDER BY count DESC, sequence ASC))::INTEGER AS rank
FROM seqc
"""

LENGTH_RULE_CONFUSION_SQL = f"""
WITH {ENCODED_CTES},
r AS (
  SELECT c.length AS cutoff,
    count(*) FILTER (WHERE e.length <= c.length AND e.outcome = 1) AS tp,
    count(*) FILTER (WHERE e.length > c.length AND e.outcome = 0) AS tn,
    count(*) FILTER (WHERE e.length <= c.length AND e.outcome = 0) AS fp,
    count(*) FILTER (WHERE e.length > c.length AND e.outcome = 1) AS fn
  FROM {_lengths('4', '16')} c, enc e GROUP BY c.length
)
SELECT cutoff, tp, tn, fp, fn, tp / nullif(tp + fp, 0)::DOUBLE AS precision,
  (tp + tn) / (tp + tn + fp + fn)::DOUBLE AS accuracy
FROM r
"""

PA_LENGTH_BY_OUTCOME_SQL = f"""
WITH {ENCODED_CTES},
lc AS (SELECT outcome, length, count(*) AS count FROM enc GROUP BY ALL)
SELECT outcome, length, count, count / sum(count) OVER (PARTITION BY outcome) AS share FROM lc
"""
