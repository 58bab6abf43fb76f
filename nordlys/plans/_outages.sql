{{hourly_complete}},
outages AS (
    SELECT npra_id, min(time) AS outage_start, max(time) + INTERVAL 1 HOUR AS outage_end, count(*) AS hours
    FROM (
        SELECT npra_id, time,
               time - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY npra_id ORDER BY time) AS run
        FROM complete WHERE NOT present OR volume IS NULL OR coalesce(coverage = 0, false)
    )
    GROUP BY npra_id, run
)
