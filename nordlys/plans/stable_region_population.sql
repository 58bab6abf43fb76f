WITH RECURSIVE {{population}},
links AS (
    SELECT munid_from AS a, munid_to AS b FROM log WHERE munid_from IS NOT NULL AND munid_to IS NOT NULL
    UNION SELECT munid_to, munid_from FROM log WHERE munid_from IS NOT NULL AND munid_to IS NOT NULL
),
reach(code, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT r.code, l.b FROM reach r JOIN links l ON l.a = r.other
),
regions AS (SELECT code, min(other) AS region FROM reach GROUP BY code)
SELECT k.year, coalesce(r.region, k.Region) AS region,
       CAST(coalesce(sum(k.value), 0) AS BIGINT) AS population, count(DISTINCT k.Region) AS n_codes
FROM pop_kept k LEFT JOIN regions r ON r.code = k.Region
GROUP BY ALL
