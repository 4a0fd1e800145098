WITH {clean_panel}, {woe},
lagged AS (
  SELECT cohort, income_volatility AS value,
         lag(income_volatility) OVER (PARTITION BY cohort, entity_id ORDER BY month_offset) AS prev_value
  FROM cohorted
),
pairs AS (SELECT cohort, value - prev_value AS x FROM lagged
          WHERE value IS NOT NULL AND prev_value IS NOT NULL),
stats AS (SELECT cohort, count(*) AS n_pairs, sum(x * x) AS sxy, sum(x * x) AS sxx
          FROM pairs GROUP BY cohort)
SELECT c.cohort, coalesce(s.n_pairs, 0) AS n_pairs,
       CASE WHEN coalesce(s.n_pairs, 0) = 0 THEN 0.1
            WHEN s.sxx = 0 OR s.sxy / s.sxx <= 0 THEN 0.01
            ELSE s.sxy / s.sxx END AS kappa
FROM (SELECT DISTINCT cohort FROM cohorted) c LEFT JOIN stats s ON s.cohort = c.cohort
