WITH {{air}}
SELECT s.municipality, v.component, CAST(date_trunc('month', v.day) AS DATE) AS month,
       avg(v.value) AS mean_value, min(v.value) AS min_value, max(v.value) AS max_value,
       count(*) AS n_values, count(DISTINCT v.id) AS n_stations
FROM valid v LEFT JOIN aq_stations s ON s.id = v.id
GROUP BY ALL
