WITH cells AS (
    SELECT table_id, Region, Tid, count(*) AS cells,
           make_date(CASE WHEN regexp_matches(Tid, '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(Tid) AS INTEGER) END, 1, 1) AS jan1
    FROM region_cells WHERE length(Region) = 4
    GROUP BY table_id, Region, Tid
),
lists AS (
    SELECT CAST(valid_from AS DATE) AS list, code FROM class_items WHERE classification = 'municipality'
),
tagged AS (
    SELECT c.*, (SELECT max(list) FROM lists WHERE list <= c.jan1) AS list FROM cells c
)
SELECT table_id, Region, Tid, cells,
       CASE WHEN list IS NULL THEN 'no_list' ELSE 'unknown_code' END AS reason
FROM tagged t
WHERE NOT EXISTS (SELECT 1 FROM lists l WHERE l.list = t.list AND l.code = t.Region)
