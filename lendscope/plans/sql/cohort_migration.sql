WITH {clean_panel}, {woe},
moves AS (
  SELECT lag(cohort) OVER (PARTITION BY entity_id ORDER BY month_offset) AS from_cohort,
         cohort AS to_cohort
  FROM cohorted
),
counts AS (SELECT from_cohort, to_cohort, count(*) AS moves FROM moves
           WHERE from_cohort IS NOT NULL GROUP BY from_cohort, to_cohort)
SELECT from_cohort, to_cohort, moves, moves / sum(moves) OVER (PARTITION BY from_cohort) AS share
FROM counts
