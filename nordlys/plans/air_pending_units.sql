WITH {{air}}
SELECT station_id, year FROM manifest m
WHERE NOT EXISTS (SELECT 1 FROM aq_blocks b WHERE b.station_id = m.station_id AND b.year = m.year)
