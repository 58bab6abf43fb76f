WITH RECURSIVE {{population}},
totals AS (SELECT year, munid, CAST(sum(population) AS BIGINT) AS total FROM panel GROUP BY ALL)
SELECT t.year, t.munid, t.total, p.total AS prev_total, t.total - p.total AS change,
       CASE WHEN p.total <> 0 THEN CAST(t.total - p.total AS DOUBLE) / p.total END AS rate
FROM totals t LEFT JOIN totals p ON p.munid = t.munid AND p.year = t.year - 1
