WITH {clean_panel}, {woe},
lagged AS (
  SELECT cohort, recovery_rate AS r,
         lag(recovery_rate) OVER (PARTITION BY cohort, entity_id ORDER BY month_offset) AS rp
  FROM cohorted
),
pairs AS (SELECT cohort, rp, r, r - rp AS y FROM lagged WHERE r IS NOT NULL AND rp IS NOT NULL),
stats AS (SELECT cohort, count(*) AS n_pairs, sum(rp * rp) AS a11, sum(rp * r) AS a12,
                 sum(r * r) AS a22, sum(rp * y) AS r1, sum(r * y) AS r2 FROM pairs GROUP BY cohort),
solved AS (
  SELECT *, a11 * a22 - a12 * a12 AS det, a11 + a22 AS tr,
         abs(a11 * a22 - a12 * a12) > 1e-12 * greatest(a11 * a22, 1e-300) AS regular FROM stats
),
b AS (
  SELECT cohort, n_pairs,
    CASE WHEN regular THEN (a22 * r1 - a12 * r2) / det WHEN tr > 0 THEN (a11 * r1 + a12 * r2) / (tr * tr) ELSE 0.0 END AS b1,
    CASE WHEN regular THEN (a11 * r2 - a12 * r1) / det WHEN tr > 0 THEN (a12 * r1 + a22 * r2) / (tr * tr) ELSE 0.0 END AS b2
  FROM solved
)
SELECT c.cohort, coalesce(b.n_pairs, 0) AS n_pairs,
  CASE WHEN coalesce(b.n_pairs, 0) <= 2 THEN 0.2 ELSE -b.b1 END AS lambda_raw,
  CASE WHEN coalesce(b.n_pairs, 0) <= 2 THEN 0.5 ELSE b.b2 END AS omega_raw
FROM (SELECT DISTINCT cohort FROM cohorted) c LEFT JOIN b ON b.cohort = c.cohort
