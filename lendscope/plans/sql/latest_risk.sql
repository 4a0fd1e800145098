WITH {latest_entry}
SELECT entity_id, month_offset, pd, risk_band FROM latest
