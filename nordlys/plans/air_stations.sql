SELECT id, station, TRY_CAST(firstMeasurment AS TIMESTAMPTZ) AS firstMeasurment,
       TRY_CAST(lastMeasurment AS TIMESTAMPTZ) AS lastMeasurment, zone, municipality, area, eoi,
       type, latitude, longitude, timestep, isVisible
FROM aq_stations
