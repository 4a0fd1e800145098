WITH {clean_panel}
SELECT entity_id, count(*) AS n_months FROM p GROUP BY entity_id HAVING count(*) > 15
