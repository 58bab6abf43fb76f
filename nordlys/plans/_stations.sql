st_kept AS (
    SELECT * FROM road_points
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY listed_pos) = 1
),
stations AS (
    SELECT row_number() OVER (ORDER BY listed_pos) - 1 AS id,
           id AS npra_id, name,
           CAST(location.municipality.number AS INTEGER) AS municipality,
           location.roadReference.shortForm AS road_ref,
           location.coordinates.latLon.lat AS lat,
           location.coordinates.latLon.lon AS lon,
           TRY_CAST(dataTimeSpan.firstData AS TIMESTAMPTZ) AS firsttime,
           TRY_CAST(dataTimeSpan.latestData.volumeByHour AS TIMESTAMPTZ) AS lasthour,
           TRY_CAST(dataTimeSpan.latestData.volumeByDay AS TIMESTAMPTZ) AS lastday,
           coalesce(trafficRegistrationType = 'BICYCLE', false) AS bike,
           coalesce(registrationFrequency = 'PERIODIC', false) AS periodic,
           coalesce(operationalStatus = 'RETIRED', false) AS retired,
           coalesce(operationalStatus = 'TEMPORARILY_OUT_OF_SERVICE', false) AS tempout
    FROM st_kept
)
