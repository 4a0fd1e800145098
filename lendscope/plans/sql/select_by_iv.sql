WITH {clean_panel}, {binning}
SELECT feature, sum(iv) AS iv, sum(iv) BETWEEN 0.02 AND 0.5 AS selected FROM bt GROUP BY feature
