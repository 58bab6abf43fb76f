SELECT code, name, CAST(valid_from AS DATE) AS date
FROM class_items
WHERE classification = 'municipality'
  AND valid_from IN (SELECT changeOccurred FROM code_changes)
