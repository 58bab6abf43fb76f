aq_st AS (
    SELECT *, TRY_CAST(firstMeasurment AS TIMESTAMPTZ) AS first_ts,
           TRY_CAST(lastMeasurment AS TIMESTAMPTZ) AS last_ts
    FROM aq_stations
),
manifest AS (
    SELECT id AS station_id, CAST(unnest(generate_series(year(first_ts), year(last_ts))) AS INTEGER) AS year
    FROM aq_st WHERE first_ts IS NOT NULL AND last_ts IS NOT NULL AND year(first_ts) <= year(last_ts)
),
in_manifest AS (
    SELECT b.* FROM aq_blocks b
    WHERE EXISTS (SELECT 1 FROM manifest m WHERE m.station_id = b.station_id AND m.year = b.year)
),
counting AS (
    SELECT station_id, year, fetched_at, component, "values"
    FROM (SELECT DISTINCT * FROM in_manifest b
          WHERE fetched_at = (SELECT min(fetched_at) FROM in_manifest x
                              WHERE x.station_id = b.station_id AND x.year = b.year))
),
readings AS (
    SELECT v.value AS value, v.qualityControlled AS qualityControlled, component,
           station_id AS id,
           CASE WHEN v.fromTime IS NOT NULL THEN TRY_CAST(v.fromTime AS TIMESTAMPTZ)
                ELSE TRY_CAST(v.toTime AS TIMESTAMPTZ) END AS time
    FROM (SELECT station_id, component, unnest("values") AS v FROM counting)
),
valid AS (
    SELECT *, CAST(CAST(time AT TIME ZONE 'UTC' AS TIMESTAMP) + INTERVAL 1 HOUR AS DATE) AS day
    FROM readings WHERE time IS NOT NULL AND value IS NOT NULL
),
daily AS (
    SELECT id, component, day, avg(value) AS mean_value, count(*) AS n_values,
           count(*) FILTER (WHERE qualityControlled) AS n_qc
    FROM valid GROUP BY id, component, day
)
