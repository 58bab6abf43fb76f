WITH {{air}},
points AS (SELECT id, component, time, avg(value) AS value FROM valid GROUP BY id, component, time),
means AS (
    SELECT p.id, p.component, p.time, avg(q.value) AS mean
    FROM points p
    JOIN points q ON q.id = p.id AND q.component = p.component
         AND date_trunc('day', q.time) BETWEEN date_trunc('day', p.time) - INTERVAL 1 DAY AND date_trunc('day', p.time)
         AND q.time > p.time - INTERVAL 8 HOUR AND q.time <= p.time
    GROUP BY p.id, p.component, p.time
    HAVING count(*) >= 6
)
SELECT id, component, CAST(CAST(time AT TIME ZONE 'UTC' AS TIMESTAMP) + INTERVAL 1 HOUR AS DATE) AS day,
       max(mean) AS peak, count(*) AS n_means
FROM means GROUP BY ALL
