-- Closed-form final states with the dynamics of each borrower's earliest cohort.
WITH {clean_panel}, {woe},
framed AS (
  SELECT entity_id, CAST(month_offset AS DOUBLE) AS t, income_volatility AS uv, recovery_rate AS ur,
         lag(CAST(month_offset AS DOUBLE)) OVER w AS tp, lead(CAST(month_offset AS DOUBLE)) OVER w AS tn,
         max(CAST(month_offset AS DOUBLE)) OVER (PARTITION BY entity_id) AS te,
         first_value(cohort) OVER w AS c0, row_number() OVER w AS i
  FROM cohorted WINDOW w AS (PARTITION BY entity_id ORDER BY month_offset)
),
terms AS (
  SELECT f.*, d.kappa, d."lambda", d.omega,
         coalesce((tp + t) / 2, t) AS lo, coalesce((t + tn) / 2, t) AS hi
  FROM framed f LEFT JOIN cohort_dynamics d ON d.cohort = f.c0
),
agg AS (
  SELECT entity_id, count(*) AS n, count(uv) AS nv, count(ur) AS nr, max(te) AS te, min(t) AS t1,
         max(CASE WHEN i = 1 THEN uv END) AS uv1, max(CASE WHEN i = 1 THEN ur END) AS ur1,
         max(kappa) AS kappa, max("lambda") AS lam, max(omega) AS omega,
         sum(uv * (exp(-kappa * (te - hi)) - exp(-kappa * (te - lo)))) AS sv,
         sum(ur * (exp(-"lambda" * (te - hi)) - exp(-"lambda" * (te - lo)))) AS sr
  FROM terms GROUP BY entity_id
)
SELECT entity_id,
       CASE WHEN n >= 2 AND nv = n THEN uv1 * exp(-kappa * (te - t1)) + sv END AS state_volatility,
       CASE WHEN n >= 2 AND nr = n THEN ur1 * exp(-lam * (te - t1)) + omega / lam * sr END AS state_recovery
FROM agg
