-- Spending categories and portfolio holdings with their stored positions.
cats AS (
  SELECT a.entity_id, u.c, u.i FROM applicants a,
    LATERAL (SELECT unnest(a.spending.categories) AS c, generate_subscripts(a.spending.categories, 1) AS i) u
),
holds AS (
  SELECT a.entity_id, u.c, u.i FROM applicants a,
    LATERAL (SELECT unnest(a.investments.portfolio) AS c, generate_subscripts(a.investments.portfolio, 1) AS i) u
)
