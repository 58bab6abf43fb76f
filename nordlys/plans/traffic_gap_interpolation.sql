WITH {{hourly_complete}},
b AS (
    SELECT *, epoch(time) AS x,
           last_value(CASE WHEN volume IS NOT NULL THEN epoch(time) END IGNORE NULLS)
               OVER (PARTITION BY npra_id ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS px,
           last_value(volume IGNORE NULLS)
               OVER (PARTITION BY npra_id ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS py,
           first_value(CASE WHEN volume IS NOT NULL THEN epoch(time) END IGNORE NULLS)
               OVER (PARTITION BY npra_id ORDER BY time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nx,
           first_value(volume IGNORE NULLS)
               OVER (PARTITION BY npra_id ORDER BY time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ny
    FROM complete
)
SELECT npra_id, time, volume,
       CASE WHEN volume IS NOT NULL THEN CAST(volume AS DOUBLE)
            WHEN py IS NULL THEN NULL
            WHEN ny IS NULL THEN CAST(py AS DOUBLE)
            ELSE py + (ny - py) * (x - px) / (nx - px) END AS volume_filled
FROM b
