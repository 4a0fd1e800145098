SELECT entity_id,
  CASE WHEN employment.current_job.salary IS NOT NULL AND employment.current_job.salary <> 0
            AND investments IS NOT NULL AND investments.total_value IS NOT NULL
       THEN least(100.0 * investments.total_value / employment.current_job.salary, 100.0)
       ELSE 0.0 END AS investment_ratio
FROM applicants
