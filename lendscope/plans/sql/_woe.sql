-- Stored-scorecard WoE of every P row (0 for NULL or no bin) and nearest cohort centre.
woe AS (
  SELECT p.*,
    coalesce((SELECT b.woe FROM scorecard_bins b WHERE b.feature = 'balance' AND NOT b.is_missing
      AND (b.lower IS NULL OR p.balance >= b.lower) AND (b.upper IS NULL OR p.balance < b.upper)
      ORDER BY b.bin_no LIMIT 1), 0.0) AS woe_balance,
    coalesce((SELECT b.woe FROM scorecard_bins b WHERE b.feature = 'region_code' AND NOT b.is_missing
      AND (b.lower IS NULL OR CAST(p.region_code AS DOUBLE) >= b.lower)
      AND (b.upper IS NULL OR CAST(p.region_code AS DOUBLE) < b.upper)
      ORDER BY b.bin_no LIMIT 1), 0.0) AS woe_region_code,
    coalesce((SELECT b.woe FROM scorecard_bins b WHERE b.feature = 'utilization' AND NOT b.is_missing
      AND (b.lower IS NULL OR p.utilization >= b.lower) AND (b.upper IS NULL OR p.utilization < b.upper)
      ORDER BY b.bin_no LIMIT 1), 0.0) AS woe_utilization,
    coalesce((SELECT b.woe FROM scorecard_bins b WHERE b.feature = 'days_past_due' AND NOT b.is_missing
      AND (b.lower IS NULL OR CAST(p.days_past_due AS DOUBLE) >= b.lower)
      AND (b.upper IS NULL OR CAST(p.days_past_due AS DOUBLE) < b.upper)
      ORDER BY b.bin_no LIMIT 1), 0.0) AS woe_days_past_due
  FROM p
),
centres AS (
  SELECT cohort,
    max(CASE WHEN feature = 'woe_balance' THEN center END) AS cb,
    max(CASE WHEN feature = 'woe_region_code' THEN center END) AS cr,
    max(CASE WHEN feature = 'woe_utilization' THEN center END) AS cu,
    max(CASE WHEN feature = 'woe_days_past_due' THEN center END) AS cd
  FROM cohort_centroids GROUP BY cohort
),
cohorted AS (
  SELECT woe.*, (SELECT c.cohort FROM centres c
    ORDER BY sqrt((woe.woe_balance - c.cb) * (woe.woe_balance - c.cb)
                + (woe.woe_region_code - c.cr) * (woe.woe_region_code - c.cr)
                + (woe.woe_utilization - c.cu) * (woe.woe_utilization - c.cu)
                + (woe.woe_days_past_due - c.cd) * (woe.woe_days_past_due - c.cd)), c.cohort
    LIMIT 1) AS cohort
  FROM woe
)
