WITH {clean_panel}, {woe}, {model_table},
cases AS (SELECT entity_id, target FROM mt WHERE state_volatility IS NOT NULL AND state_recovery IS NOT NULL)
SELECT entity_id,
  CAST((row_number() OVER (PARTITION BY target ORDER BY md5('42:' || CAST(entity_id AS VARCHAR)), entity_id) - 1) % 5 AS INTEGER) AS fold
FROM cases
