WITH {clean_panel}, {binning}
SELECT * FROM bt
