WITH {{air}}
SELECT station_id, year FROM manifest m
WHERE NOT EXISTS (SELECT 1 FROM counting c
                  WHERE c.station_id = m.station_id AND c.year = m.year AND len(c."values") > 0)
