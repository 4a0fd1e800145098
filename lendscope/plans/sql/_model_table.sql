-- Model table: each borrower's latest cohorted row with the two state features
-- (parameters from the cohort of the borrower's earliest row).
framed AS (
  SELECT entity_id, CAST(month_offset AS DOUBLE) AS t, income_volatility AS uv, recovery_rate AS ur,
         lag(CAST(month_offset AS DOUBLE)) OVER w AS tp, lead(CAST(month_offset AS DOUBLE)) OVER w AS tn,
         max(CAST(month_offset AS DOUBLE)) OVER (PARTITION BY entity_id) AS te,
         first_value(cohort) OVER w AS c0, row_number() OVER w AS i
  FROM cohorted WINDOW w AS (PARTITION BY entity_id ORDER BY month_offset)
),
terms AS (
  SELECT f.*, d.kappa, d."lambda" AS lam, d.omega,
         coalesce((tp + t) / 2, t) AS lo, coalesce((t + tn) / 2, t) AS hi
  FROM framed f LEFT JOIN cohort_dynamics d ON d.cohort = f.c0
),
state_agg AS (
  SELECT entity_id, count(*) AS n, count(uv) AS nv, count(ur) AS nr, max(te) AS te, min(t) AS t1,
         max(CASE WHEN i = 1 THEN uv END) AS uv1, max(CASE WHEN i = 1 THEN ur END) AS ur1,
         max(kappa) AS kappa, max(lam) AS lam, max(omega) AS omega,
         sum(uv * (exp(-kappa * (te - hi)) - exp(-kappa * (te - lo)))) AS sv,
         sum(ur * (exp(-lam * (te - hi)) - exp(-lam * (te - lo)))) AS sr
  FROM terms GROUP BY entity_id
),
states AS (
  SELECT entity_id,
         CASE WHEN n >= 2 AND nv = n THEN uv1 * exp(-kappa * (te - t1)) + sv END AS state_volatility,
         CASE WHEN n >= 2 AND nr = n THEN ur1 * exp(-lam * (te - t1)) + omega / lam * sr END AS state_recovery
  FROM state_agg
),
latest_cohorted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY month_offset DESC) AS rn
    FROM cohorted) WHERE rn = 1
),
mt AS (
  SELECT l.entity_id, l.month_offset, l.target, l.woe_balance, l.woe_region_code,
         l.woe_utilization, l.woe_days_past_due, l.cohort, s.state_volatility, s.state_recovery
  FROM latest_cohorted l JOIN states s ON s.entity_id = l.entity_id
),
coefs AS (
  SELECT cohort,
    max(CASE WHEN term = 'intercept' THEN coef END) AS c_int,
    max(CASE WHEN term = 'month_offset' THEN coef END) AS c_mo,
    max(CASE WHEN term = 'woe_balance' THEN coef END) AS c_wb,
    max(CASE WHEN term = 'woe_region_code' THEN coef END) AS c_wr,
    max(CASE WHEN term = 'woe_utilization' THEN coef END) AS c_wu,
    max(CASE WHEN term = 'woe_days_past_due' THEN coef END) AS c_wd,
    max(CASE WHEN term = 'state_volatility' THEN coef END) AS c_sv,
    max(CASE WHEN term = 'state_recovery' THEN coef END) AS c_sr
  FROM cohort_coefs GROUP BY cohort
),
scored AS (
  SELECT mt.*,
    c.c_int + c.c_mo * mt.month_offset + c.c_wb * mt.woe_balance + c.c_wr * mt.woe_region_code
      + c.c_wu * mt.woe_utilization + c.c_wd * mt.woe_days_past_due
      + c.c_sv * mt.state_volatility + c.c_sr * mt.state_recovery AS raw
  FROM mt LEFT JOIN coefs c ON c.cohort = mt.cohort
),
scored_pd AS (
  SELECT *, CASE WHEN raw IS NULL THEN NULL ELSE least(greatest(raw, 0.0), 1.0) END AS pd FROM scored
)
