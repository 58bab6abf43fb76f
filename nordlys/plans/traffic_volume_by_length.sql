WITH {{traffic_lengths}}
SELECT npra_id, time, length, volume, coverage FROM length_rows
