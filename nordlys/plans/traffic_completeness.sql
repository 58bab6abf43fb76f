WITH {{traffic_hours}}
SELECT npra_id, min(time) AS first_time, max(time) AS last_time, count(*) AS hours_present,
       CAST((epoch(max(time)) - epoch(min(time))) // 3600 AS BIGINT) + 1 AS hours_span,
       count(*) / (CAST((epoch(max(time)) - epoch(min(time))) // 3600 AS BIGINT) + 1.0) AS share
FROM hours GROUP BY npra_id
