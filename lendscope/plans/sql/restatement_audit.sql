-- Distinct whole rows per borrower-month (GROUP BY treats NULL = NULL and NaN = NaN).
WITH versions AS (
  SELECT entity_id, month_offset, min(loaded_at) AS loaded_at, count(*) AS copies
  FROM borrower_months
  GROUP BY entity_id, month_offset, target, income_volatility, recovery_rate, balance, region_code,
           n_lines, spend, monthly_income, utilization, days_past_due, loaded_at
)
SELECT entity_id, month_offset, sum(copies) AS n_rows, count(*) AS n_versions,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM versions GROUP BY entity_id, month_offset HAVING count(*) > 1
