{{crosswalk}},
pop_cells AS (
    SELECT CASE WHEN regexp_matches(Tid, '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(Tid) AS INTEGER) END AS year,
           Region,
           CASE WHEN regexp_matches(regexp_replace(Alder, '\+$', ''), '^\s*[+-]?[0-9]+\s*$')
                THEN CAST(trim(regexp_replace(Alder, '\+$', '')) AS INTEGER) END AS age,
           CASE WHEN regexp_matches(value, '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(value) AS BIGINT) END AS value
    FROM region_cells
    WHERE table_id = '07459' AND length(Region) = 4
),
pop_kept AS (
    SELECT * FROM pop_cells
    QUALIFY coalesce(sum(value) OVER (PARTITION BY year, Region), 0) <> 0
),
panel AS (
    SELECT k.year, coalesce(c.code_anchor, k.Region) AS munid, k.age,
           CAST(coalesce(sum(k.value), 0) AS BIGINT) AS population
    FROM pop_kept k LEFT JOIN crosswalk c ON c.code = k.Region
    GROUP BY ALL
)
