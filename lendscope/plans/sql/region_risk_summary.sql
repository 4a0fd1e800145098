WITH {clean_panel}, {woe}, {model_table},
per AS (
  SELECT s.region_code, count(*) AS borrowers, sum(s.target) AS defaults, avg(sp.pd) AS mean_pd
  FROM snap s LEFT JOIN scored_pd sp ON sp.entity_id = s.entity_id GROUP BY s.region_code
)
SELECT r.region_code, r.state, coalesce(per.borrowers, 0) AS borrowers,
  coalesce(per.defaults, 0) AS defaults,
  CASE WHEN per.borrowers > 0 THEN per.defaults / per.borrowers END AS default_rate, per.mean_pd
FROM regions r LEFT JOIN per ON per.region_code = r.region_code
