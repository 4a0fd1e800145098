WITH {clean_panel}, {woe}, {model_table},
s AS (SELECT pd, target FROM scored_pd WHERE pd IS NOT NULL),
counts AS (SELECT sum(target) AS n_pos, count(*) - sum(target) AS n_neg FROM s),
pairs AS (
  SELECT sum(CASE WHEN p.pd > q.pd THEN 1.0 WHEN p.pd = q.pd THEN 0.5 ELSE 0.0 END) AS wins
  FROM s p JOIN s q ON p.target = 1 AND q.target = 0
)
SELECT CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS auc,
       CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg
FROM counts, pairs
