WITH {clean_panel}, {woe},
lagged AS (
  SELECT cohort,
    income_volatility - lag(income_volatility, 1) OVER w AS y,
    abs(lag(monthly_income, 1) OVER w - lag(monthly_income, 2) OVER w) - lag(income_volatility, 1) OVER w AS x
  FROM cohorted WINDOW w AS (PARTITION BY cohort, entity_id ORDER BY month_offset)
),
stats AS (SELECT cohort, count(*) AS n_pairs, sum(x * y) AS sxy, sum(x * x) AS sxx
          FROM lagged WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY cohort)
SELECT c.cohort, coalesce(s.n_pairs, 0) AS n_pairs,
       CASE WHEN s.sxx <> 0 THEN s.sxy / s.sxx END AS kappa
FROM (SELECT DISTINCT cohort FROM cohorted) c LEFT JOIN stats s ON s.cohort = c.cohort
