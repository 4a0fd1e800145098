WITH {clean_panel}, {woe}, {model_table}
SELECT entity_id, cohort, raw, pd FROM scored_pd
