WITH {{traffic_hours}},
w AS (SELECT npra_id, volume, TRY_CAST(substr(from_text, 1, 19) AS TIMESTAMP) AS wall
      FROM hours WHERE volume IS NOT NULL)
SELECT npra_id, year(wall) AS year, isodow(wall) AS weekday, hour(wall) AS hour,
       count(*) AS n, avg(volume) AS mean_volume
FROM w GROUP BY ALL
