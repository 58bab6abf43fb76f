quarters AS (
    SELECT table_id, Makrost,
           CASE WHEN regexp_matches(Tid, '^([0-9]{4})K([1-4])$')
                THEN make_date(CAST(regexp_extract(Tid, '^([0-9]{4})K([1-4])$', 1) AS INTEGER),
                               CAST(regexp_extract(Tid, '^([0-9]{4})K([1-4])$', 2) AS INTEGER) * 3 - 2, 1)
           END AS time,
           Tid,
           CASE WHEN regexp_matches(value, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN CAST(trim(value) AS DOUBLE) END AS value
    FROM macro_cells
),
gdp AS (
    SELECT time,
           max(CASE WHEN Makrost = 'bnpb.nr23_9' THEN value END) AS gdp,
           max(CASE WHEN Makrost = 'bnpb.nr23_9fn' THEN value END) AS gdp_mainland
    FROM quarters WHERE table_id = '09190' GROUP BY time
),
quarterly AS (SELECT time, max(value) AS population FROM quarters WHERE table_id = '01222' GROUP BY time),
yearly AS (
    SELECT make_date(CAST(trim(Tid) AS INTEGER) - 1, 10, 1) AS time, max(value) AS population
    FROM quarters WHERE table_id = '06913' AND regexp_matches(Tid, '^\s*[+-]?[0-9]+\s*$')
    GROUP BY 1
),
override AS (SELECT * FROM quarterly WHERE time = DATE '1997-10-01'),
placed AS (
    SELECT * FROM (
        SELECT * FROM yearly WHERE time NOT IN (SELECT time FROM override)
        UNION ALL SELECT * FROM override
    ) WHERE time <= DATE '1997-10-01'
),
spine AS (
    SELECT CAST(unnest(generate_series(CAST((SELECT min(time) FROM placed) AS TIMESTAMP),
                                       TIMESTAMP '1997-10-01', INTERVAL 3 MONTH)) AS DATE) AS time
),
est AS (
    SELECT s.time, p.population, year(s.time) * 4 + quarter(s.time) - 1 AS x
    FROM spine s LEFT JOIN placed p ON p.time = s.time
),
bounds AS (
    SELECT *,
           last_value(CASE WHEN population IS NOT NULL THEN x END IGNORE NULLS)
               OVER (ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS px,
           last_value(population IGNORE NULLS)
               OVER (ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS py,
           first_value(CASE WHEN population IS NOT NULL THEN x END IGNORE NULLS)
               OVER (ORDER BY x ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nx,
           first_value(population IGNORE NULLS)
               OVER (ORDER BY x ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ny
    FROM est
),
estimate AS (
    SELECT time,
           CASE WHEN population IS NOT NULL THEN population
                WHEN py IS NULL THEN NULL
                WHEN ny IS NULL THEN py
                ELSE py + (ny - py) * (x - px) / (nx - px) END AS population
    FROM bounds
),
population AS (
    SELECT time, population FROM estimate WHERE time < DATE '1997-10-01'
    UNION ALL
    SELECT time, population FROM quarterly WHERE time >= DATE '1997-10-01'
),
gdp_population AS (
    SELECT g.time, g.gdp, g.gdp_mainland, p.population
    FROM gdp g JOIN population p ON p.time = g.time
)
