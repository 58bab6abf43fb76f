WITH {{hourly_complete}}
SELECT npra_id, time, volume, coverage, present FROM complete
