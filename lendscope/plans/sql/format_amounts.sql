WITH {rupees}
SELECT entity_id, s AS salary, '₹' || grouped AS "full",
  CASE WHEN s IS NULL OR s = 0 THEN '₹0'
       WHEN s >= 10000000 THEN '₹' || format('{:.1f}', floor(s / 10000000.0 * 10 + 0.5) / 10) || 'Cr'
       WHEN s >= 100000 THEN '₹' || format('{:.1f}', floor(s / 100000.0 * 10 + 0.5) / 10) || 'L'
       WHEN s >= 1000 THEN '₹' || format('{:.1f}', floor(s / 1000.0 * 10 + 0.5) / 10) || 'K'
       ELSE '₹' || grouped END AS compact
FROM grouped
