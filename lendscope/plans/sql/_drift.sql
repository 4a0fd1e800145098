-- W: latest WoE values per borrower; equal-width baseline (last edge = maximum);
-- live window of the highest ids; live shares on the baseline edges; PSI per feature.
w_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY month_offset DESC) AS rn FROM woe)
  WHERE rn = 1
),
w_long AS (
  SELECT entity_id, 'woe_balance' AS feature, woe_balance AS x FROM w_latest
  UNION ALL SELECT entity_id, 'woe_region_code', woe_region_code FROM w_latest
  UNION ALL SELECT entity_id, 'woe_utilization', woe_utilization FROM w_latest
  UNION ALL SELECT entity_id, 'woe_days_past_due', woe_days_past_due FROM w_latest
),
ranges AS (
  SELECT feature, count(*) AS total,
    CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
    CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM w_long GROUP BY feature
),
edges AS (
  SELECT r.feature, CAST(j AS INTEGER) AS bin, r.total,
    r.lo + j * (r.hi - r.lo) / 10 AS lower,
    CASE WHEN j = 9 THEN r.hi ELSE r.lo + (j + 1) * (r.hi - r.lo) / 10 END AS upper
  FROM ranges r, range(10) t(j)
),
base AS (
  SELECT e.feature, e.bin, e.lower, e.upper,
    CASE WHEN e.total > 0 THEN count(l.x) / e.total ELSE 0.0 END AS share
  FROM edges e LEFT JOIN w_long l ON l.feature = e.feature AND l.x >= e.lower
       AND (l.x < e.upper OR e.bin = 9)
  GROUP BY e.feature, e.bin, e.lower, e.upper, e.total
),
ids AS (SELECT DISTINCT entity_id FROM p),
live_ids AS (
  SELECT entity_id FROM (SELECT entity_id, row_number() OVER (ORDER BY entity_id DESC) AS r,
                                count(*) OVER () AS n FROM ids)
  WHERE r <= greatest(1000, floor(0.1 * n))
),
live_long AS (SELECT * FROM w_long WHERE entity_id IN (SELECT entity_id FROM live_ids)),
live_kept AS (
  SELECT l.feature, l.x FROM live_long l JOIN ranges r ON r.feature = l.feature
  WHERE l.x >= (SELECT min(lower) FROM edges e WHERE e.feature = l.feature)
    AND l.x <= (SELECT max(upper) FROM edges e WHERE e.feature = l.feature)
),
live_counts AS (
  SELECT e.feature, e.bin, e.lower, e.upper, count(k.x) AS c FROM edges e
  LEFT JOIN live_kept k ON k.feature = e.feature AND k.x >= e.lower AND (k.x < e.upper OR e.bin = 9)
  GROUP BY e.feature, e.bin, e.lower, e.upper
),
live AS (
  SELECT feature, bin, lower, upper,
    CASE WHEN sum(c) OVER (PARTITION BY feature) > 0 THEN c / sum(c) OVER (PARTITION BY feature)
         ELSE 0.0 END AS share
  FROM live_counts
),
psi AS (
  SELECT b.feature, sum((l.share - b.share) * ln((l.share + 1e-6) / (b.share + 1e-6))) AS psi
  FROM base b JOIN live l ON l.feature = b.feature AND l.bin = b.bin GROUP BY b.feature
)
