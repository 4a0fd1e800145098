WITH {latest_entry}, {rupees}
SELECT a.entity_id, a.personal.name AS name, l.risk_band,
  CASE WHEN l.pd IS NULL THEN NULL ELSE format('{:.2f}', floor(l.pd * 100 * 100 + 0.5) / 100) END AS pd_percent,
  CASE WHEN a.employment.current_job.title IS NULL OR a.employment.current_job.title = ''
       THEN 'Not Available' ELSE a.employment.current_job.title END AS occupation,
  CASE WHEN a.profile.address IS NULL THEN 'Location Not Available'
       ELSE concat_ws(', ', a.profile.address.city, a.profile.address.state) END AS location,
  CASE WHEN g.s IS NULL OR g.s = 0 THEN 'N/A' ELSE '₹' || g.grouped END AS salary
FROM applicants a JOIN latest l ON l.entity_id = a.entity_id JOIN grouped g ON g.entity_id = a.entity_id
