WITH RECURSIVE {{population}},
{{air}}, {{stations}},
{{traffic_hours}},
people AS (SELECT year, munid, CAST(sum(population) AS BIGINT) AS population FROM panel GROUP BY ALL),
{{income_rows}},
{{cpi}},
earned AS (
    SELECT i.year, i.munid, i.nhouseholds,
           i.income * (SELECT max(cpi) FROM cpi WHERE year = 2015) / nullif(c.cpi, 0) AS real_income
    FROM income i LEFT JOIN cpi c ON c.year = i.year
),
classes AS (
    SELECT TRY_CAST(code AS INTEGER) AS munid, max(TRY_CAST(target_code AS INTEGER)) AS centrality
    FROM class_items
    WHERE classification = 'centrality' AND CAST(valid_from AS DATE) = (
        SELECT max(CAST(valid_from AS DATE)) FROM class_items WHERE classification = 'centrality')
    GROUP BY 1
),
volumes AS (
    SELECT year(h.day) AS year, coalesce(c.code_anchor, lpad(CAST(s.municipality AS VARCHAR), 4, '0')) AS munid,
           CAST(sum(h.volume) AS BIGINT) AS traffic_volume
    FROM hours h JOIN stations s ON s.npra_id = h.npra_id
    LEFT JOIN crosswalk c ON c.code = lpad(CAST(s.municipality AS VARCHAR), 4, '0')
    WHERE s.municipality IS NOT NULL
    GROUP BY ALL
),
station_means AS (
    SELECT id, year(day) AS year, avg(mean_value) AS mean_value FROM daily WHERE component = 'NO2' GROUP BY ALL
),
no2 AS (
    SELECT m.year, coalesce(c.code_anchor, s.municipality) AS munid, avg(m.mean_value) AS no2_mean
    FROM station_means m JOIN (SELECT DISTINCT id, municipality FROM aq_stations) s ON s.id = m.id
    LEFT JOIN crosswalk c ON c.code = s.municipality
    GROUP BY ALL
)
SELECT p.year, p.munid, p.population, e.nhouseholds, e.real_income, k.centrality, v.traffic_volume, n.no2_mean
FROM people p LEFT JOIN earned e USING (year, munid)
LEFT JOIN classes k ON k.munid = CAST(p.munid AS INTEGER)
LEFT JOIN volumes v ON v.year = p.year AND v.munid = p.munid
LEFT JOIN no2 n ON n.year = p.year AND n.munid = p.munid
