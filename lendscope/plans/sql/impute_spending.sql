WITH q AS (
  SELECT entity_id,
    CASE WHEN employment.current_job.salary IS NULL OR employment.current_job.salary = 0 THEN 600000.0
         ELSE CAST(employment.current_job.salary AS DOUBLE) END AS s
  FROM applicants
  WHERE spending IS NULL OR spending.categories IS NULL OR len(spending.categories) = 0
     OR coalesce(list_sum(list_transform(spending.categories, lambda c: coalesce(c.amount, 0))), 0) = 0
),
t AS (SELECT entity_id, s / 12 * CASE WHEN s > 1500000 THEN 0.60 WHEN s < 400000 THEN 0.85 ELSE 0.70 END AS total FROM q),
shares(name, share) AS (VALUES ('groceries', 0.25), ('transportation', 0.18), ('utilities', 0.12),
  ('entertainment', 0.15), ('shopping', 0.12), ('dining', 0.10), ('healthcare', 0.05), ('other', 0.03))
SELECT entity_id, name, CAST(floor(total * share + 0.5) AS BIGINT) AS amount,
       CAST(floor(total + 0.5) AS BIGINT) AS average_monthly
FROM t, shares
