-- Stored-bin counts on the snapshot, with per-feature WoE and IV.
long AS (
  SELECT 'balance' AS feature, balance AS x, target FROM snap
  UNION ALL SELECT 'region_code', CAST(region_code AS DOUBLE), target FROM snap
  UNION ALL SELECT 'utilization', utilization, target FROM snap
  UNION ALL SELECT 'days_past_due', CAST(days_past_due AS DOUBLE), target FROM snap
),
assigned AS (
  SELECT l.feature, l.target,
    CASE WHEN l.x IS NULL THEN (SELECT b.bin_no FROM scorecard_bins b
                                WHERE b.feature = l.feature AND b.is_missing LIMIT 1)
         ELSE (SELECT b.bin_no FROM scorecard_bins b WHERE b.feature = l.feature AND NOT b.is_missing
               AND (b.lower IS NULL OR l.x >= b.lower) AND (b.upper IS NULL OR l.x < b.upper)
               ORDER BY b.bin_no LIMIT 1) END AS bin_no
  FROM long l
),
counts AS (
  SELECT b.feature, b.bin_no,
         count(a.bin_no) AS n, coalesce(sum(a.target), 0) AS events
  FROM scorecard_bins b LEFT JOIN assigned a ON a.feature = b.feature AND a.bin_no = b.bin_no
  GROUP BY b.feature, b.bin_no
),
shares AS (
  SELECT *, n - events AS non_events,
         (n - events) / sum(n - events) OVER (PARTITION BY feature) AS g,
         events / sum(events) OVER (PARTITION BY feature) AS bshare
  FROM counts
),
bt AS (
  SELECT feature, bin_no, n, events, non_events,
         CASE WHEN n > 0 THEN events / n END AS event_rate,
         CASE WHEN events > 0 AND non_events > 0 THEN ln(g / bshare) ELSE 0.0 END AS woe,
         CASE WHEN events > 0 AND non_events > 0 THEN (g - bshare) * ln(g / bshare) ELSE 0.0 END AS iv
  FROM shares
)
