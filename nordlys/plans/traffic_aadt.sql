WITH {{traffic_hours}},
days AS (
    SELECT npra_id, day, count(*) AS n,
           count(*) FILTER (WHERE volume IS NOT NULL AND coverage = 1.0) AS good,
           sum(volume) AS volume,
           CASE WHEN month(day) = 3 AND dayofweek(day) = 0 AND day(day) > 24 THEN 23
                WHEN month(day) = 10 AND dayofweek(day) = 0 AND day(day) > 24 THEN 25
                ELSE 24 END AS expected
    FROM hours GROUP BY npra_id, day
)
SELECT npra_id, year(day) AS year, count(*) AS n_days, avg(volume) AS aadt
FROM days WHERE good = expected AND n = good
GROUP BY npra_id, year(day)
