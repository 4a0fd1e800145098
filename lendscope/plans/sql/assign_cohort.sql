WITH {clean_panel}, {woe}
SELECT entity_id, month_offset, cohort FROM cohorted
