{{traffic_hours}},
length_rows AS (
    SELECT npra_id, time, from_text, day,
           json_extract_string(l, '$.lengthRange.representation') AS length,
           TRY_CAST(json_extract_string(l, '$.total.volumeNumbers.volume') AS BIGINT) AS volume,
           TRY_CAST(json_extract_string(l, '$.total.coverage.percentage') AS DOUBLE) / 100.0 AS coverage
    FROM (SELECT *, unnest(CAST(lengths AS JSON[])) AS l FROM hours
          WHERE coalesce(json_array_length(lengths), 0) > 0)
    UNION ALL
    SELECT npra_id, time, from_text, day,
           unnest(['[...,5.6)', '[5.6,...)', '[5.6,7.6)', '[7.6,12.5)', '[12.5,16.0)',
                   '[16.0,24.0)', '[24.0,..)']) AS length,
           CAST(NULL AS BIGINT) AS volume, CAST(NULL AS DOUBLE) AS coverage
    FROM hours WHERE coalesce(json_array_length(lengths), 0) = 0
)
