WITH cells AS (
    SELECT CASE WHEN regexp_matches(Tid, '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(Tid) AS INTEGER) END AS year,
           Region,
           CASE WHEN regexp_matches(value, '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(value) AS BIGINT) END AS value
    FROM region_cells WHERE table_id = '07459'
),
parts AS (
    SELECT substr(Region, 1, 2) AS county, year, value FROM cells
    WHERE length(Region) = 4
    QUALIFY coalesce(sum(value) OVER (PARTITION BY year, Region), 0) <> 0
),
p AS (SELECT county, year, CAST(sum(value) AS BIGINT) AS parts_total FROM parts GROUP BY ALL),
c AS (SELECT Region AS county, year, CAST(sum(value) AS BIGINT) AS control_total
      FROM cells WHERE length(Region) = 2 GROUP BY ALL)
SELECT p.county, p.year, p.parts_total, c.control_total,
       abs(p.parts_total - c.control_total) AS abs_diff
FROM p LEFT JOIN c ON c.county = p.county AND c.year = p.year
