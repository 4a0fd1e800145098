WITH q AS (
  SELECT entity_id,
    CASE WHEN employment.current_job.salary IS NULL OR employment.current_job.salary = 0 THEN 600000.0
         ELSE CAST(employment.current_job.salary AS DOUBLE) END AS s
  FROM applicants
  WHERE investments IS NULL OR investments.portfolio IS NULL OR len(investments.portfolio) = 0
     OR coalesce(list_sum(list_transform(investments.portfolio, lambda c: coalesce(c.amount, 0))), 0) = 0
),
t AS (SELECT entity_id,
        s * CASE WHEN s > 1500000 THEN 3.0 WHEN s > 1000000 THEN 2.5 WHEN s < 500000 THEN 0.8 ELSE 1.5 END AS cap,
        CASE WHEN s > 1500000 THEN 'Aggressive' WHEN s > 800000 THEN 'Moderate' ELSE 'Conservative' END AS risk_profile
      FROM q),
splits(risk_profile, name, share) AS (VALUES
  ('Aggressive', 'stocks', 0.50), ('Aggressive', 'mutualFunds', 0.25), ('Aggressive', 'bonds', 0.10),
  ('Aggressive', 'fixedDeposits', 0.10), ('Aggressive', 'other', 0.05),
  ('Moderate', 'stocks', 0.35), ('Moderate', 'mutualFunds', 0.30), ('Moderate', 'bonds', 0.15),
  ('Moderate', 'fixedDeposits', 0.15), ('Moderate', 'other', 0.05),
  ('Conservative', 'stocks', 0.25), ('Conservative', 'mutualFunds', 0.25), ('Conservative', 'bonds', 0.20),
  ('Conservative', 'fixedDeposits', 0.25), ('Conservative', 'other', 0.05))
SELECT t.entity_id, sp.name, CAST(floor(t.cap * sp.share + 0.5) AS BIGINT) AS amount,
       CAST(floor(t.cap + 0.5) AS BIGINT) AS total_value, t.risk_profile
FROM t JOIN splits sp ON sp.risk_profile = t.risk_profile
