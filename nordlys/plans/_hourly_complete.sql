{{traffic_hours}},
bounds AS (SELECT npra_id, min(time) AS lo, max(time) AS hi FROM hours GROUP BY npra_id),
spine AS (SELECT npra_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS time FROM bounds),
complete AS (
    SELECT s.npra_id, s.time, h.volume, h.coverage, h.npra_id IS NOT NULL AS present
    FROM spine s LEFT JOIN hours h ON h.npra_id = s.npra_id AND h.time = s.time
)
