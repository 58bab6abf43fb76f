WITH {{daily_totals}}
SELECT npra_id, day, hours, volume, hours_full FROM daily
