-- Latest history entry: greatest month_offset, first stored on ties, NULL offsets never win.
entries AS (
  SELECT a.entity_id, u.e, u.i
  FROM applicants a, LATERAL (SELECT unnest(a.history) AS e, generate_subscripts(a.history, 1) AS i) u
),
latest AS (
  SELECT a.entity_id, l.e.month_offset AS month_offset, l.e.pd AS pd, l.e.risk_band AS risk_band
  FROM applicants a LEFT JOIN (
    SELECT entity_id, e, row_number() OVER (PARTITION BY entity_id ORDER BY e.month_offset DESC, i) AS rn
    FROM entries WHERE e.month_offset IS NOT NULL) l ON l.entity_id = a.entity_id AND l.rn = 1
)
