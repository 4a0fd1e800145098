SELECT entity_id, (profile IS NOT NULL AND employment IS NOT NULL AND spending IS NOT NULL
                   AND investments IS NOT NULL AND location IS NOT NULL) AS has_enhanced_data
FROM applicants
