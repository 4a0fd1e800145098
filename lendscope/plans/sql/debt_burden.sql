WITH {clean_panel},
o AS (SELECT DISTINCT ON (obligation_id) obligation_id, entity_id, month_offset, amount FROM obligations),
m AS (SELECT entity_id, month_offset, count(*) AS n, coalesce(sum(amount), 0.0) AS total
      FROM o GROUP BY entity_id, month_offset)
SELECT p.entity_id, p.month_offset, coalesce(m.n, 0) AS n_obligations,
       coalesce(m.total, 0.0) AS obligations_total,
       CASE WHEN p.monthly_income IS NOT NULL AND p.monthly_income <> 0
            THEN coalesce(m.total, 0.0) / p.monthly_income END AS debt_burden
FROM p LEFT JOIN m ON m.entity_id = p.entity_id AND m.month_offset = p.month_offset
