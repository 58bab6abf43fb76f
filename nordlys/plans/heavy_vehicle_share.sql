WITH {{traffic_lengths}},
per_hour AS (
    SELECT npra_id, time, day,
           sum(volume) FILTER (WHERE length = '[...,5.6)') AS s,
           sum(volume) FILTER (WHERE length = '[5.6,...)') AS l
    FROM length_rows WHERE length IN ('[...,5.6)', '[5.6,...)')
    GROUP BY npra_id, time, day
)
SELECT npra_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_hours,
       CAST(sum(s) AS BIGINT) AS short_volume, CAST(sum(l) AS BIGINT) AS long_volume,
       CAST(sum(l) AS DOUBLE) / nullif(sum(s) + sum(l), 0) AS share
FROM per_hour WHERE s IS NOT NULL AND l IS NOT NULL
GROUP BY ALL
