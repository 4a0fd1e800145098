WITH {clean_panel},
peers AS (SELECT region_code, month_offset, avg(CASE WHEN days_past_due > 0 THEN 1.0 ELSE 0.0 END) AS peer
          FROM p GROUP BY region_code, month_offset),
rows AS (SELECT p.entity_id, p.month_offset, q.peer FROM p JOIN peers q
         ON q.region_code = p.region_code AND q.month_offset = p.month_offset),
framed AS (
  SELECT entity_id, CAST(month_offset AS DOUBLE) AS t, peer AS u,
         lag(CAST(month_offset AS DOUBLE)) OVER w AS tp, lead(CAST(month_offset AS DOUBLE)) OVER w AS tn,
         max(CAST(month_offset AS DOUBLE)) OVER (PARTITION BY entity_id) AS te, row_number() OVER w AS i
  FROM rows WINDOW w AS (PARTITION BY entity_id ORDER BY month_offset)
),
agg AS (
  SELECT entity_id, count(*) AS n, max(te) AS te, min(t) AS t1, max(CASE WHEN i = 1 THEN u END) AS u1,
         sum(u * (exp(-0.3 * (te - coalesce((t + tn) / 2, t))) - exp(-0.3 * (te - coalesce((tp + t) / 2, t))))) AS s
  FROM framed GROUP BY entity_id
)
SELECT entity_id, CASE WHEN n >= 2 THEN u1 * exp(-0.3 * (te - t1)) + s END AS contagion FROM agg
