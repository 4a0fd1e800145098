WITH {clean_panel}
SELECT entity_id,
       row_number() OVER (PARTITION BY entity_id ORDER BY month_offset DESC) AS position,
       month_offset, target, income_volatility, recovery_rate, balance, region_code, n_lines,
       spend, monthly_income, utilization, days_past_due, loaded_at
FROM p WHERE entity_id IN (SELECT entity_id FROM applicants)
