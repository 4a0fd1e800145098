WITH {latest_entry}
SELECT entity_id, pd, risk_band AS stored_band,
  coalesce(risk_band, CASE WHEN pd IS NULL THEN NULL WHEN pd < 0.30 THEN 'Low'
                           WHEN pd <= 0.70 THEN 'Medium' ELSE 'High' END) AS risk_band
FROM latest
