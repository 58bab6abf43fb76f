WITH {{traffic_hours}}
SELECT npra_id, time, volume, coverage FROM hours
