WITH {{traffic_hours}}, {{stations}},
points AS (
    SELECT npra_id, lpad(CAST(municipality AS VARCHAR), 4, '0') AS code
    FROM stations WHERE municipality IS NOT NULL
),
per_point AS (
    SELECT h.npra_id, year(h.day) AS year, sum(h.volume) AS v, p.code
    FROM hours h JOIN points p ON p.npra_id = h.npra_id
    GROUP BY h.npra_id, year(h.day), p.code
),
traffic AS (
    SELECT code, year, CAST(sum(v) AS BIGINT) AS volume, count(*) AS n_points FROM per_point GROUP BY code, year
),
population AS (
    SELECT Region AS code, TRY_CAST(Tid AS INTEGER) AS year,
           sum(CASE WHEN regexp_matches(value, '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(value) AS BIGINT) END) AS population
    FROM region_cells WHERE table_id = '07459' GROUP BY ALL
)
SELECT t.code, t.year, t.volume, t.n_points, CAST(p.population AS BIGINT) AS population,
       CAST(t.volume AS DOUBLE) / nullif(p.population, 0) AS volume_per_capita
FROM traffic t LEFT JOIN population p ON p.code = t.code AND p.year = t.year
