WITH {clean_panel}, {woe}, {drift}
SELECT feature, bin, lower, upper, share FROM base
