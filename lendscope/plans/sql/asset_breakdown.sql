WITH {items},
x AS (SELECT entity_id, CAST(i AS INTEGER) AS position, c.name AS name,
             CAST(coalesce(c.amount, 0) AS BIGINT) AS amount FROM holds),
t AS (SELECT entity_id, sum(amount) AS total FROM x GROUP BY entity_id)
SELECT x.entity_id, position, name, amount, 100.0 * amount / total AS percent,
  CAST(row_number() OVER (PARTITION BY x.entity_id ORDER BY amount DESC, position) AS INTEGER) AS rank,
  100.0 * sum(amount) OVER (PARTITION BY x.entity_id ORDER BY position
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / total AS running_percent
FROM x JOIN t ON t.entity_id = x.entity_id WHERE t.total > 0
