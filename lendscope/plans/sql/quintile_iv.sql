-- IV over exact snapshot quintiles (split k at position ceil(k*m/5)) plus a missing bin.
WITH {clean_panel},
long AS (
  SELECT 'income_volatility' AS feature, CAST(income_volatility AS DOUBLE) AS x, target FROM snap
  UNION ALL SELECT 'recovery_rate' AS feature, CAST(recovery_rate AS DOUBLE) AS x, target FROM snap
  UNION ALL SELECT 'balance' AS feature, CAST(balance AS DOUBLE) AS x, target FROM snap
  UNION ALL SELECT 'region_code' AS feature, CAST(region_code AS DOUBLE) AS x, target FROM snap
  UNION ALL SELECT 'n_lines' AS feature, CAST(n_lines AS DOUBLE) AS x, target FROM snap
  UNION ALL SELECT 'spend' AS feature, CAST(spend AS DOUBLE) AS x, target FROM snap
  UNION ALL SELECT 'monthly_income' AS feature, CAST(monthly_income AS DOUBLE) AS x, target FROM snap
  UNION ALL SELECT 'utilization' AS feature, CAST(utilization AS DOUBLE) AS x, target FROM snap
  UNION ALL SELECT 'days_past_due' AS feature, CAST(days_past_due AS DOUBLE) AS x, target FROM snap
),
ranked AS (
  SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) AS r,
         count(*) OVER (PARTITION BY feature) AS m
  FROM long WHERE x IS NOT NULL
),
splits AS (
  SELECT feature, list_sort(list_distinct(list(x))) AS s FROM ranked
  WHERE r IN ((m + 4) // 5, (2 * m + 4) // 5, (3 * m + 4) // 5, (4 * m + 4) // 5)
  GROUP BY feature
),
binned AS (
  SELECT l.feature, l.target,
    CASE WHEN l.x IS NULL THEN -1 ELSE len(list_filter(s.s, lambda v: v <= l.x)) END AS bin
  FROM long l LEFT JOIN splits s ON s.feature = l.feature
),
counts AS (SELECT feature, bin, count(*) AS n, sum(target) AS events FROM binned GROUP BY feature, bin),
shares AS (
  SELECT *, n - events AS ne,
         (n - events) / sum(n - events) OVER (PARTITION BY feature) AS g,
         events / sum(events) OVER (PARTITION BY feature) AS b
  FROM counts
),
iv AS (
  SELECT feature, sum(CASE WHEN events > 0 AND ne > 0 THEN (g - b) * ln(g / b) ELSE 0.0 END) AS iv
  FROM shares GROUP BY feature
),
names(feature) AS (VALUES ('income_volatility'), ('recovery_rate'), ('balance'), ('region_code'), ('n_lines'), ('spend'), ('monthly_income'), ('utilization'), ('days_past_due'))
SELECT n.feature, coalesce(iv.iv, 0.0) AS iv, coalesce(iv.iv, 0.0) BETWEEN 0.02 AND 0.5 AS selected
FROM names n LEFT JOIN iv ON iv.feature = n.feature
