-- Indian digit grouping of whole rupee amounts: last three digits, then pairs.
amounts AS (
  SELECT entity_id, employment.current_job.salary AS s,
         CAST(abs(employment.current_job.salary) AS VARCHAR) AS digits
  FROM applicants
),
grouped AS (
  SELECT entity_id, s,
    CASE WHEN s IS NULL THEN NULL
         WHEN length(digits) <= 3 THEN (CASE WHEN s < 0 THEN '-' ELSE '' END) || digits
         ELSE (CASE WHEN s < 0 THEN '-' ELSE '' END)
              || array_to_string(list_reverse([reverse(substr(reverse(substr(digits, 1, length(digits) - 3)), 2 * k + 1, 2))
                                               FOR k IN range(CAST(ceil((length(digits) - 3) / 2.0) AS BIGINT))]), ',')
              || ',' || substr(digits, length(digits) - 2, 3) END AS grouped
  FROM amounts
)
