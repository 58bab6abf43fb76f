inc_cells AS (
    SELECT CASE WHEN regexp_matches(Tid, '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(Tid) AS INTEGER) END AS year,
           Region, ContentsCode,
           CASE WHEN regexp_matches(value, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN CAST(trim(value) AS DOUBLE) END AS value
    FROM region_cells
    WHERE table_id = '06944' AND length(Region) = 4 AND value NOT IN ('.', ':')
      AND CASE WHEN regexp_matches(HusholdType, '^\s*[+-]?[0-9]+\s*$')
               THEN CAST(trim(HusholdType) AS INTEGER) END = 0
),
per_code AS (
    SELECT year, Region,
           sum(CASE WHEN ContentsCode = 'AntallHushold' THEN value END) AS h,
           sum(CASE WHEN ContentsCode = 'InntSkatt' THEN value END) AS i
    FROM inc_cells GROUP BY year, Region
),
income AS (
    SELECT p.year, coalesce(c.code_forward, p.Region) AS munid,
           CAST(coalesce(sum(h), 0) AS BIGINT) AS nhouseholds,
           coalesce(sum(h * i), 0) / nullif(coalesce(sum(h), 0), 0) AS income
    FROM per_code p LEFT JOIN crosswalk c ON c.code = p.Region
    GROUP BY ALL
)
