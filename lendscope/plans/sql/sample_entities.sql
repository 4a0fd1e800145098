-- The 1000 long-history borrowers first in seeded-hash order (MD5 of "42:<id>").
WITH {clean_panel},
pool AS (SELECT entity_id FROM p GROUP BY entity_id HAVING count(*) > 15)
SELECT entity_id FROM pool ORDER BY md5('42:' || CAST(entity_id AS VARCHAR)), entity_id LIMIT 1000
