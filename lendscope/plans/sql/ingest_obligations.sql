SELECT DISTINCT ON (obligation_id) obligation_id, entity_id, month_offset,
       regexp_replace(lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS kind,
       lender, amount, recorded_at
FROM obligations
