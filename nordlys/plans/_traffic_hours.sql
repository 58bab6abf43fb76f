t_landed AS (
    SELECT request_id, npra_id, fetched_at,
           CAST(json_extract(body, '$.data.trafficData.volume.byHour.edges') AS JSON[]) AS edges
    FROM road_payloads
    WHERE status = 200 AND json_valid(body)
),
t_edges AS (
    SELECT request_id, npra_id, fetched_at, unnest(edges) AS edge,
           generate_subscripts(edges, 1) AS pos
    FROM t_landed
),
t_rows AS (
    SELECT request_id, npra_id, fetched_at, pos,
           json_extract_string(edge, '$.node.from') AS from_text,
           TRY_CAST(json_extract_string(edge, '$.node.from') AS TIMESTAMPTZ) AS time,
           TRY_CAST(json_extract_string(edge, '$.node.total.volumeNumbers.volume') AS BIGINT) AS volume,
           TRY_CAST(json_extract_string(edge, '$.node.total.coverage.percentage') AS DOUBLE) / 100.0 AS coverage,
           json_extract(edge, '$.node.byLengthRange') AS lengths
    FROM t_edges
),
hours AS (
    SELECT npra_id, time, volume, coverage, from_text, lengths,
           TRY_CAST(substr(from_text, 1, 10) AS DATE) AS day
    FROM t_rows
    WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY npra_id, time ORDER BY fetched_at, request_id, pos) = 1
)
