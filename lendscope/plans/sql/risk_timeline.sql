WITH {latest_entry}
SELECT entity_id,
  row_number() OVER (PARTITION BY entity_id ORDER BY e.month_offset IS NULL, e.month_offset DESC, i) AS position,
  e.month_offset AS month_offset, floor(e.pd * 100 * 10 + 0.5) / 10 AS pd_percent, e.risk_band AS risk_band
FROM entries
