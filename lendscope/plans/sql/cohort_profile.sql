WITH {clean_panel}, {woe},
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY month_offset DESC) AS rn
    FROM cohorted) WHERE rn = 1
)
SELECT c.cohort, count(l.entity_id) AS borrowers, coalesce(sum(l.target), 0) AS defaults,
       CASE WHEN count(l.entity_id) > 0 THEN sum(l.target) / count(l.entity_id) END AS default_rate
FROM (SELECT DISTINCT cohort FROM cohort_centroids) c LEFT JOIN latest l ON l.cohort = c.cohort
GROUP BY c.cohort
