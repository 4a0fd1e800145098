WITH {clean_panel}, {woe}, {drift}
SELECT feature, psi, CAST(row_number() OVER (ORDER BY psi DESC, feature) AS INTEGER) AS rank FROM psi
