WITH RECURSIVE {{population}}
SELECT year, munid, CAST(floor(age / 5) * 5 AS INTEGER) AS band_start,
       CAST(sum(population) AS BIGINT) AS population
FROM panel GROUP BY ALL
