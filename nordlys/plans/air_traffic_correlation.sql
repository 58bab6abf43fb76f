WITH {{air}}, {{traffic_hours}}, {{stations}},
no2 AS (
    SELECT s.municipality, d.day, avg(d.mean_value) AS no2
    FROM daily d JOIN aq_stations s ON s.id = d.id
    WHERE d.component = 'NO2'
    GROUP BY ALL
),
points AS (
    SELECT npra_id, lpad(CAST(municipality AS VARCHAR), 4, '0') AS municipality
    FROM stations WHERE municipality IS NOT NULL
),
tdaily AS (
    SELECT npra_id, CAST(CAST(time AT TIME ZONE 'UTC' AS TIMESTAMP) + INTERVAL 1 HOUR AS DATE) AS day,
           sum(volume) AS volume
    FROM hours WHERE volume IS NOT NULL GROUP BY ALL
),
traffic AS (
    SELECT p.municipality, t.day, sum(t.volume) AS traffic
    FROM tdaily t JOIN points p ON p.npra_id = t.npra_id GROUP BY ALL
),
both_days AS (SELECT * FROM no2 JOIN traffic USING (municipality, day))
SELECT municipality, year(day) AS year, count(*) AS n_days,
       CASE WHEN count(*) >= 3 AND stddev_pop(no2) > 0 AND stddev_pop(traffic) > 0
            THEN corr(no2, traffic) END AS r
FROM both_days GROUP BY ALL
