WITH {clean_panel}, {woe},
lagged AS (
  SELECT entity_id, month_offset, cohort, income_volatility AS value,
         lag(income_volatility) OVER (PARTITION BY cohort, entity_id ORDER BY month_offset) AS prev_value
  FROM cohorted
)
SELECT entity_id, month_offset, cohort, value, prev_value, value - prev_value AS change
FROM lagged WHERE value IS NOT NULL AND prev_value IS NOT NULL
