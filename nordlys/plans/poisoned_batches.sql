SELECT batch_id, min(country) AS country, min(datetime) AS first_hour, count(*) AS hours,
       CAST(sum(len(list_filter(cells, lambda c: lower(c.value) LIKE '%error%'))) AS BIGINT) AS bad_cells
FROM unit_frames
GROUP BY batch_id
HAVING sum(len(list_filter(cells, lambda c: lower(c.value) LIKE '%error%'))) > 0
