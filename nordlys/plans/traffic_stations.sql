WITH {{stations}}
SELECT id, npra_id, name, municipality, road_ref, lat, lon, firsttime, lasthour, lastday,
       bike, periodic, retired, tempout
FROM stations
