WITH {clean_panel},
o AS (SELECT DISTINCT ON (obligation_id) obligation_id, entity_id, month_offset, amount FROM obligations),
m AS (SELECT entity_id, month_offset, coalesce(sum(amount), 0.0) AS total FROM o GROUP BY entity_id, month_offset),
people AS (
  SELECT entity_id, employment.current_job.salary AS salary, employment.stability_score AS stability_score,
         CASE WHEN regexp_full_match(trim(personal.dob), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(personal.dob), '%d/%m/%Y') AS DATE)
              WHEN regexp_full_match(trim(personal.dob), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trim(personal.dob), '%Y-%m-%d') AS DATE) END AS born
  FROM applicants
),
dated AS (SELECT *, CAST(DATE '2025-11-01' + to_months(month_offset) AS DATE) AS day FROM p)
SELECT d.* EXCLUDE (loaded_at, day), coalesce(m.total, 0.0) AS obligations_total,
       CASE WHEN d.monthly_income <> 0 THEN coalesce(m.total, 0.0) / d.monthly_income END AS debt_burden,
       CASE WHEN born <= day THEN CAST(date_sub('year', born, day) AS INTEGER) END AS age_years,
       a.salary, a.stability_score, r.unemployment_rate, r.average_income
FROM dated d
LEFT JOIN m ON m.entity_id = d.entity_id AND m.month_offset = d.month_offset
LEFT JOIN people a ON a.entity_id = d.entity_id
LEFT JOIN regions r ON r.region_code = d.region_code
