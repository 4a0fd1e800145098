WITH {clean_panel}, {woe}
SELECT entity_id, month_offset, woe_balance, woe_region_code, woe_utilization, woe_days_past_due, cohort
FROM cohorted
