WITH {{windows}},
done AS (
    SELECT npra_id, TRY_CAST(window_from AS TIMESTAMPTZ) AS window_start
    FROM road_payloads WHERE status = 200 AND json_valid(body)
)
SELECT w.npra_id, w.window_start, w.window_end FROM windows w
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.npra_id = w.npra_id AND d.window_start = w.window_start)
