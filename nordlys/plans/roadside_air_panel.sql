WITH {{air}}, {{stations}},
{{traffic_hours}},
totals AS (
    SELECT npra_id, day, count(*) AS hours, CAST(sum(volume) AS BIGINT) AS volume FROM hours GROUP BY ALL
),
places AS (
    SELECT DISTINCT id, latitude, longitude FROM aq_stations
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
    SELECT p.id, s.npra_id, 2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin(radians(s.lat - p.latitude) / 2), 2)
               + cos(radians(p.latitude)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - p.longitude) / 2), 2)
           ))) AS distance_km
    FROM places p, stations s
    WHERE NOT s.bike AND s.lat BETWEEN -90 AND 90 AND s.lon BETWEEN -180 AND 180
),
nearest AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_km, npra_id) = 1
)
SELECT d.id, d.component, d.day, d.mean_value, n.npra_id, n.distance_km, t.volume, t.hours
FROM daily d LEFT JOIN nearest n ON n.id = d.id
LEFT JOIN totals t ON t.npra_id = n.npra_id AND t.day = d.day
