WITH o AS (
  SELECT DISTINCT ON (obligation_id) obligation_id, entity_id, amount,
         regexp_replace(lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS kind
  FROM obligations
)
SELECT kind, count(*) AS n_records, count(DISTINCT entity_id) AS n_borrowers,
       coalesce(sum(amount), 0.0) AS total_amount,
       sum(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS n_null_amount
FROM o GROUP BY kind
