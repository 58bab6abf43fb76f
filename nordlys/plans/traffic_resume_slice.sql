WITH {{stations}}
SELECT id, npra_id FROM stations
WHERE firsttime IS NOT NULL
QUALIFY row_number() OVER (ORDER BY id) > 100
