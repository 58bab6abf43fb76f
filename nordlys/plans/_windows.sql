{{stations}},
win_starts AS (
    SELECT npra_id,
           unnest(generate_series(firsttime,
                                  coalesce(lasthour, TIMESTAMPTZ '2025-01-01 00:00:00+00') - INTERVAL 1 MICROSECOND,
                                  INTERVAL 100 HOUR)) AS window_start
    FROM stations
    WHERE firsttime IS NOT NULL
      AND firsttime < coalesce(lasthour, TIMESTAMPTZ '2025-01-01 00:00:00+00')
),
windows AS (
    SELECT npra_id, window_start, window_start + INTERVAL 100 HOUR AS window_end,
           strftime(CAST(window_start AT TIME ZONE 'UTC' AS TIMESTAMP) + INTERVAL 1 HOUR,
                    '%Y-%m-%dT%H:00:00+01:00') AS window_from,
           strftime(CAST(window_start AT TIME ZONE 'UTC' AS TIMESTAMP) + INTERVAL 101 HOUR,
                    '%Y-%m-%dT%H:00:00+01:00') AS window_to
    FROM win_starts
)
