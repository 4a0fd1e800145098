WITH {clean_panel}, {woe}, {drift}, {model_table},
s AS (SELECT pd, target FROM scored_pd WHERE pd IS NOT NULL),
counts AS (SELECT sum(target) AS n_pos, count(*) - sum(target) AS n_neg FROM s),
pairs AS (
  SELECT sum(CASE WHEN p.pd > q.pd THEN 1.0 WHEN p.pd = q.pd THEN 0.5 ELSE 0.0 END) AS wins
  FROM s p JOIN s q ON p.target = 1 AND q.target = 0
),
auc AS (SELECT CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS live_auc
        FROM counts, pairs),
m AS (SELECT max(psi) AS max_psi FROM psi)
SELECT (SELECT max(loaded_at) FROM borrower_months) AS as_of, max_psi, live_auc,
  (coalesce(max_psi > 0.25, false) OR coalesce(live_auc < 0.75, false)) AS retrain,
  list_filter(['max_psi_exceeds_0.25', 'live_auc_below_0.75'],
              lambda r: (r = 'max_psi_exceeds_0.25' AND coalesce(max_psi > 0.25, false))
                        OR (r = 'live_auc_below_0.75' AND coalesce(live_auc < 0.75, false))) AS reasons
FROM m, auc
