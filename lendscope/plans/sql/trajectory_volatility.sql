WITH {latest_entry}
SELECT entity_id, CAST(count(*) AS INTEGER) AS n_points, stddev_samp(e.pd) AS volatility
FROM entries WHERE e.pd IS NOT NULL GROUP BY entity_id HAVING count(*) >= 2
