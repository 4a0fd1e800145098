SELECT entity_id,
  CAST(coalesce(floor(100 * employment.stability_score + 0.5), 0) AS INTEGER) AS stability,
  CASE WHEN employment.current_job.salary IS NULL THEN 0.0
       ELSE least(100.0 * employment.current_job.salary / 2000000, 100.0) END AS income_stability
FROM applicants
