WITH {clean_panel},
ids AS (SELECT DISTINCT entity_id FROM p),
ranked AS (SELECT entity_id, row_number() OVER (ORDER BY entity_id DESC) AS r,
                  count(*) OVER () AS n FROM ids)
SELECT entity_id FROM ranked WHERE r <= greatest(1000, floor(0.1 * n))
