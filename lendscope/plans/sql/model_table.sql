WITH {clean_panel}, {woe}, {model_table}
SELECT * FROM mt
