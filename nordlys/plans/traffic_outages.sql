WITH {{outages}}
SELECT npra_id, outage_start, outage_end, hours FROM outages
