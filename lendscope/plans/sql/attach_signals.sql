WITH {clean_panel}, {woe}
SELECT entity_id, month_offset, cohort, income_volatility, recovery_rate FROM cohorted
