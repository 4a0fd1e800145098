WITH f AS (
  SELECT entity_id, 1 AS position, 'Full Name' AS label, personal.name AS value FROM applicants
  UNION ALL SELECT entity_id, 2, 'Date of Birth', personal.dob FROM applicants
  UNION ALL SELECT entity_id, 3, 'Gender', personal.gender FROM applicants
  UNION ALL SELECT entity_id, 4, 'Phone', profile.phone FROM applicants
  UNION ALL SELECT entity_id, 5, 'Email', profile.email FROM applicants
  UNION ALL SELECT entity_id, 6, 'Address',
    CASE WHEN profile.address.street IS NOT NULL AND profile.address.street <> ''
         THEN profile.address.street || ', ' || profile.address.city || ', ' || profile.address.state
              || ' ' || profile.address.pincode END FROM applicants
)
SELECT entity_id, CAST(position AS INTEGER) AS position, label, value FROM f
WHERE value IS NOT NULL AND value <> ''
