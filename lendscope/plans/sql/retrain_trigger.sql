WITH {clean_panel}, {woe}, {drift},
m AS (SELECT max(psi) AS max_psi FROM psi)
SELECT (SELECT max(loaded_at) FROM borrower_months) AS as_of, max_psi, 0.74 AS live_auc,
  (coalesce(max_psi > 0.25, false) OR 0.74 < 0.75) AS retrain,
  list_filter(['max_psi_exceeds_0.25', 'live_auc_below_0.75'],
              lambda r: (r = 'max_psi_exceeds_0.25' AND coalesce(max_psi > 0.25, false))
                        OR (r = 'live_auc_below_0.75' AND 0.74 < 0.75)) AS reasons
FROM m
