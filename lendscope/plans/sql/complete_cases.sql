WITH {clean_panel}, {woe}, {model_table}
SELECT * FROM mt WHERE state_volatility IS NOT NULL AND state_recovery IS NOT NULL
  AND month_offset IS NOT NULL AND target IS NOT NULL AND cohort IS NOT NULL
