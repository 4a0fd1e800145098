WITH {clean_panel}, {woe}, {model_table},
terms_long AS (
  SELECT entity_id, cohort, 'month_offset' AS term, CAST(month_offset AS DOUBLE) AS value FROM scored_pd WHERE pd IS NOT NULL
  UNION ALL SELECT entity_id, cohort, 'woe_balance', woe_balance FROM scored_pd WHERE pd IS NOT NULL
  UNION ALL SELECT entity_id, cohort, 'woe_region_code', woe_region_code FROM scored_pd WHERE pd IS NOT NULL
  UNION ALL SELECT entity_id, cohort, 'woe_utilization', woe_utilization FROM scored_pd WHERE pd IS NOT NULL
  UNION ALL SELECT entity_id, cohort, 'woe_days_past_due', woe_days_past_due FROM scored_pd WHERE pd IS NOT NULL
  UNION ALL SELECT entity_id, cohort, 'state_volatility', state_volatility FROM scored_pd WHERE pd IS NOT NULL
  UNION ALL SELECT entity_id, cohort, 'state_recovery', state_recovery FROM scored_pd WHERE pd IS NOT NULL
),
parts AS (
  SELECT l.*, round(c.coef * (l.value - avg(l.value) OVER (PARTITION BY l.cohort, l.term)), 9) + 0.0 AS contribution
  FROM terms_long l JOIN cohort_coefs c ON c.cohort = l.cohort AND c.term = l.term
)
SELECT entity_id, cohort, term, value, contribution,
       CAST(row_number() OVER (PARTITION BY entity_id ORDER BY contribution DESC, term) AS INTEGER) AS "rank"
FROM parts
