-- Clean panel P: valid rows, NaN as NULL, one row per borrower-month
-- (latest load; ties by balance, utilization, spend, then the other columns, NULL lowest).
-- NaN is detected through its text form: isnan() can be folded away by column statistics.
valid_rows AS (
  SELECT entity_id, month_offset, target,
         CASE WHEN CAST(income_volatility AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE income_volatility END AS income_volatility,
         CASE WHEN CAST(recovery_rate AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE recovery_rate END AS recovery_rate,
         CASE WHEN CAST(balance AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE balance END AS balance,
         region_code, n_lines,
         CASE WHEN CAST(spend AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE spend END AS spend,
         CASE WHEN CAST(monthly_income AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE monthly_income END AS monthly_income,
         CASE WHEN CAST(utilization AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE utilization END AS utilization,
         days_past_due, loaded_at
  FROM borrower_months
  WHERE entity_id IS NOT NULL AND month_offset IS NOT NULL AND target IN (0, 1)
),
p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY entity_id, month_offset
      ORDER BY loaded_at DESC, balance DESC NULLS LAST, utilization DESC NULLS LAST,
               spend DESC NULLS LAST, target DESC, income_volatility DESC NULLS LAST,
               recovery_rate DESC NULLS LAST, region_code DESC NULLS LAST, n_lines DESC NULLS LAST,
               monthly_income DESC NULLS LAST, days_past_due DESC NULLS LAST) AS rn
    FROM valid_rows) WHERE rn = 1
),
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY month_offset DESC) AS rn FROM p)
  WHERE rn = 1
)
