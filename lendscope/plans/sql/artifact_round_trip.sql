WITH {clean_panel}, {woe}, {model_table}
SELECT entity_id, cohort, state_volatility, state_recovery, pd,
  CAST(floor(CASE WHEN pd <= 0.15 THEN 780 + (1 - pd / 0.15) * 120
                  WHEN pd <= 0.70 THEN 650 + (1 - (pd - 0.15) / 0.55) * 130
                  ELSE 300 + (1 - (pd - 0.70) / 0.30) * 350 END + 0.5) AS INTEGER) AS credit_score,
  CASE WHEN pd IS NULL THEN NULL WHEN pd < 0.30 THEN 'Low' WHEN pd <= 0.70 THEN 'Medium'
       ELSE 'High' END AS risk_band
FROM scored_pd
