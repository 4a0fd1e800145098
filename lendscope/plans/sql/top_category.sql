WITH {items},
best AS (
  SELECT entity_id, c.name AS name,
         row_number() OVER (PARTITION BY entity_id ORDER BY c.amount DESC, i) AS rn
  FROM cats WHERE c.amount > 0
)
SELECT a.entity_id,
  CASE WHEN a.spending.categories IS NULL OR len(a.spending.categories) = 0 THEN 'N/A'
       WHEN b.name IS NULL THEN ''
       ELSE upper(substr(b.name, 1, 1)) || substr(b.name, 2) END AS top_category
FROM applicants a LEFT JOIN best b ON b.entity_id = a.entity_id AND b.rn = 1
