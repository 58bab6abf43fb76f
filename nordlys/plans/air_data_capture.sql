WITH {{air}},
counts AS (SELECT id, component, year(day) AS year, count(*) AS n_values FROM valid GROUP BY ALL)
SELECT c.id, c.component, c.year, c.n_values,
       CASE WHEN s.timestep > 0
            THEN CAST(floor((make_date(c.year + 1, 1, 1) - make_date(c.year, 1, 1)) * 86400.0 / s.timestep) AS BIGINT)
       END AS expected,
       c.n_values / nullif(CASE WHEN s.timestep > 0
            THEN CAST(floor((make_date(c.year + 1, 1, 1) - make_date(c.year, 1, 1)) * 86400.0 / s.timestep) AS BIGINT)
       END, 0) AS capture
FROM counts c LEFT JOIN aq_stations s ON s.id = c.id
