WITH {items},
f AS (
  SELECT a.entity_id,
    CASE WHEN EXISTS (SELECT 1 FROM cats c WHERE c.entity_id = a.entity_id AND lower(trim(c.c.name)) = 'entertainment' AND coalesce(c.c.amount, 0) > 0) THEN 1 ELSE 0 END AS flag_entertainment,
    CASE WHEN EXISTS (SELECT 1 FROM cats c WHERE c.entity_id = a.entity_id AND lower(trim(c.c.name)) = 'dining' AND coalesce(c.c.amount, 0) > 0) THEN 1 ELSE 0 END AS flag_dining,
    CASE WHEN EXISTS (SELECT 1 FROM cats c WHERE c.entity_id = a.entity_id AND lower(trim(c.c.name)) = 'shopping' AND coalesce(c.c.amount, 0) > 0) THEN 1 ELSE 0 END AS flag_shopping
  FROM applicants a
)
SELECT entity_id, CAST(flag_entertainment AS INTEGER) AS flag_entertainment,
  CAST(flag_dining AS INTEGER) AS flag_dining, CAST(flag_shopping AS INTEGER) AS flag_shopping,
  1 / (1 + exp(-(-1.0 + 0.6 * flag_entertainment + 0.4 * flag_dining + 0.5 * flag_shopping))) AS preference
FROM f
