WITH t AS (
  SELECT entity_id, CAST(employment.current_job.salary AS DOUBLE) AS s, spending IS NOT NULL AS has_spending,
    CAST(coalesce(list_sum(list_transform(spending.categories, lambda c: coalesce(c.amount, 0))), 0) AS DOUBLE) AS m
  FROM applicants
)
SELECT entity_id,
  CASE WHEN s IS NOT NULL AND s <> 0 THEN CAST(floor(s / 12 + 0.5) AS BIGINT) END AS monthly_income,
  CASE WHEN s IS NOT NULL AND s <> 0 AND has_spending THEN least(1200 * m / s, 100.0) ELSE 0.0 END AS spending_share,
  CASE WHEN s IS NOT NULL AND s <> 0 AND has_spending THEN greatest(100 - 1200 * m / s, 0.0) ELSE 0.0 END AS savings_rate
FROM t
