WITH h AS (
  SELECT a.entity_id, u.h, u.i FROM applicants a,
    LATERAL (SELECT unnest(a.investments.portfolio) AS h, generate_subscripts(a.investments.portfolio, 1) AS i) u
)
SELECT entity_id, CAST(i AS INTEGER) AS position, h.name AS name,
  lower(regexp_replace(h.name, '\s+', '', 'g')) AS normalized,
  CASE WHEN lower(regexp_replace(h.name, '\s+', '', 'g')) IN ('stocks', 'equity') THEN 'high'
       WHEN lower(regexp_replace(h.name, '\s+', '', 'g')) IN ('bonds', 'debt', 'fixeddeposits') THEN 'low'
       ELSE 'medium' END AS risk
FROM h
