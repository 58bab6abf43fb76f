WITH usable AS (
    SELECT request_id, npra_id, window_from, fetched_at,
           CAST(json_extract(body, '$.data.trafficData.volume.byHour.edges') AS JSON[]) AS edges
    FROM road_payloads WHERE status = 200 AND json_valid(body)
),
ok AS (
    SELECT *, lag(request_id) OVER (PARTITION BY npra_id, window_from ORDER BY fetched_at, request_id) AS previous_id
    FROM usable WHERE len(edges) > 0
),
points AS (
    SELECT request_id, time, value, count(*) AS n
    FROM (
        SELECT request_id, TRY_CAST(json_extract_string(edge, '$.node.from') AS TIMESTAMPTZ) AS time,
               TRY_CAST(json_extract_string(edge, '$.node.total.volumeNumbers.volume') AS DOUBLE) AS value
        FROM (SELECT request_id, unnest(edges) AS edge FROM ok)
    )
    WHERE time IS NOT NULL GROUP BY ALL
),
pairs AS (SELECT request_id, previous_id FROM ok WHERE previous_id IS NOT NULL),
seen AS (
    SELECT p.request_id, p.previous_id, q.time, q.value
    FROM pairs p JOIN points q ON q.request_id IN (p.request_id, p.previous_id)
    GROUP BY ALL
)
SELECT 'traffic' AS feed, s.request_id AS response_id, s.previous_id, CAST(NULL AS VARCHAR) AS series, s.time, s.value,
       coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after
FROM seen s
LEFT JOIN points b ON b.request_id = s.previous_id AND b.time = s.time AND b.value IS NOT DISTINCT FROM s.value
LEFT JOIN points a ON a.request_id = s.request_id AND a.time = s.time AND a.value IS NOT DISTINCT FROM s.value
WHERE coalesce(b.n, 0) <> coalesce(a.n, 0)
