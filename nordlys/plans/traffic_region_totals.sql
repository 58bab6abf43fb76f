WITH {{traffic_hours}}, {{stations}},
located AS (
    SELECT h.npra_id, CAST(date_trunc('month', h.day) AS DATE) AS month, h.volume,
           lpad(CAST(s.municipality AS VARCHAR), 4, '0') AS municipality,
           substr(lpad(CAST(s.municipality AS VARCHAR), 4, '0'), 1, 2) AS county
    FROM hours h LEFT JOIN stations s ON s.npra_id = h.npra_id
),
totals AS (
    SELECT 'point' AS level, month, county, municipality, npra_id, sum(volume) AS volume, count(*) AS hours,
           count(DISTINCT npra_id) AS n_points
    FROM located GROUP BY month, county, municipality, npra_id
    UNION ALL
    SELECT 'municipality', month, county, municipality, NULL, sum(volume), count(*), count(DISTINCT npra_id)
    FROM located GROUP BY month, county, municipality
    UNION ALL
    SELECT 'county', month, county, NULL, NULL, sum(volume), count(*), count(DISTINCT npra_id)
    FROM located GROUP BY month, county
    UNION ALL
    SELECT 'country', month, NULL, NULL, NULL, sum(volume), count(*), count(DISTINCT npra_id)
    FROM located GROUP BY month
)
SELECT level, month, county, municipality, npra_id, CAST(volume AS BIGINT) AS volume, hours, n_points FROM totals
