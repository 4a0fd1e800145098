-- Exact mean silhouette over all borrowers (pairwise Euclidean distances).
WITH {clean_panel}, {woe},
pts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT entity_id, cohort, woe_balance AS a, woe_region_code AS b, woe_utilization AS c,
           woe_days_past_due AS d,
           row_number() OVER (PARTITION BY entity_id ORDER BY month_offset DESC) AS rn
    FROM cohorted) WHERE rn = 1
),
sizes AS (SELECT cohort, count(*) AS size FROM pts GROUP BY cohort),
dsum AS (
  SELECT i.entity_id, i.cohort AS own, j.cohort AS other,
         sum(sqrt((i.a - j.a) * (i.a - j.a) + (i.b - j.b) * (i.b - j.b)
                + (i.c - j.c) * (i.c - j.c) + (i.d - j.d) * (i.d - j.d))) AS total
  FROM pts i, pts j GROUP BY i.entity_id, i.cohort, j.cohort
),
per AS (
  SELECT d.entity_id,
    max(CASE WHEN d.own = d.other THEN s.size END) AS own_size,
    max(CASE WHEN d.own = d.other THEN d.total END) AS own_total,
    min(CASE WHEN d.own <> d.other THEN d.total / s.size END) AS bmin
  FROM dsum d JOIN sizes s ON s.cohort = d.other GROUP BY d.entity_id
),
s AS (
  SELECT entity_id,
    CASE WHEN own_size <= 1 THEN 0.0
         WHEN greatest(own_total / (own_size - 1), bmin) = 0 THEN 0.0
         ELSE (bmin - own_total / (own_size - 1)) / greatest(own_total / (own_size - 1), bmin) END AS s
  FROM per
)
SELECT CASE WHEN (SELECT count(*) FROM sizes) >= 2 THEN avg(s) END AS silhouette,
       count(*) AS n_borrowers, CAST((SELECT count(*) FROM sizes) AS INTEGER) AS n_cohorts
FROM s
