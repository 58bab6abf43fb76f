WITH items AS (SELECT * FROM class_items WHERE classification = 'centrality'),
current AS (
    SELECT code, max(target_code) AS target_code FROM items
    WHERE CAST(valid_from AS DATE) = (SELECT max(CAST(valid_from AS DATE)) FROM items)
    GROUP BY code
)
SELECT CASE WHEN regexp_matches(code, '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(code) AS INTEGER) END AS munid,
       CASE WHEN regexp_matches(target_code, '^\s*[+-]?[0-9]+\s*$')
            THEN CAST(trim(target_code) AS INTEGER) END AS centrality
FROM current
