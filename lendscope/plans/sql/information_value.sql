WITH {clean_panel}, {binning}
SELECT feature, sum(iv) AS iv FROM bt GROUP BY feature
