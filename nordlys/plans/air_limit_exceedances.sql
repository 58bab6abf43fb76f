WITH {{air}}
SELECT id, year(day) AS year, count(*) AS days_with_data,
       count(*) FILTER (WHERE mean_value > 50.0) AS days_over
FROM daily WHERE component = 'PM10'
GROUP BY id, year(day)
