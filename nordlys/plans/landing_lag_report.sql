WITH landed AS (
    SELECT 'grid' AS feed, fetched_at, period_end AS period_end FROM grid_documents
    UNION ALL
    SELECT 'traffic', fetched_at, TRY_CAST(window_to AS TIMESTAMPTZ) FROM road_payloads
    UNION ALL
    SELECT 'air', fetched_at, make_timestamptz(year + 1, 1, 1, 0, 0, 0, 'UTC')
    FROM (SELECT DISTINCT station_id, year, fetched_at FROM aq_blocks)
),
lags AS (
    SELECT feed, fetched_at, (epoch_us(fetched_at) - epoch_us(period_end)) / 86400000000.0 AS lag
    FROM landed
)
SELECT feed, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS landed_on, count(*) AS responses,
       count(*) FILTER (WHERE lag > 30) AS late, max(lag) AS max_lag_days
FROM lags GROUP BY ALL
