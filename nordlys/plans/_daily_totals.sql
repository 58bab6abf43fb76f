{{traffic_hours}},
daily AS (
    SELECT npra_id, day, count(*) AS hours, CAST(sum(volume) AS BIGINT) AS volume,
           count(*) FILTER (WHERE coverage = 1.0) AS hours_full
    FROM hours GROUP BY npra_id, day
)
