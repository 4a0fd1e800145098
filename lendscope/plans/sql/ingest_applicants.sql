WITH m AS (
  SELECT entity_id,
    list_filter([CASE WHEN personal IS NULL THEN 'personal' END,
                 CASE WHEN chart_path IS NULL OR chart_path = '' THEN 'chart_path' END,
                 CASE WHEN summary IS NULL OR summary = '' THEN 'summary' END,
                 CASE WHEN history IS NULL THEN 'history' END], lambda x: x IS NOT NULL) AS missing,
    (profile IS NOT NULL AND employment IS NOT NULL AND spending IS NOT NULL
     AND investments IS NOT NULL AND location IS NOT NULL) AS has_enhanced_data
  FROM applicants
)
SELECT entity_id, len(missing) = 0 AS is_valid, missing, has_enhanced_data FROM m
