WITH RECURSIVE {{population}},
sizes AS (SELECT year, Region, sum(value) AS size FROM pop_kept GROUP BY ALL),
edges AS (
    SELECT DISTINCT date, munid_from AS k, munid_to AS v, year(date) AS size_year, true AS ahead
    FROM log WHERE date <= DATE '2020-01-01'
    UNION ALL
    SELECT DISTINCT date, munid_to, munid_from, year(date) - 1, false FROM log WHERE date > DATE '2020-01-01'
),
parts AS (
    SELECT e.date, e.k, e.v, e.ahead,
           CASE WHEN coalesce(sum(s.size) OVER w, 0) > 0
                THEN CAST(coalesce(s.size, 0) AS DOUBLE) / sum(s.size) OVER w ELSE 1.0 / count(*) OVER w END AS part
    FROM edges e LEFT JOIN sizes s ON s.Region = e.v AND s.year = e.size_year
    WINDOW w AS (PARTITION BY e.date, e.k, e.ahead)
),
turns AS (
    SELECT date, ahead, row_number() OVER (PARTITION BY ahead ORDER BY CASE WHEN ahead THEN date END,
                                                                    CASE WHEN NOT ahead THEN date END DESC) AS i
    FROM (SELECT DISTINCT date, ahead FROM edges)
),
walk(year, code, cur, share, i) AS (
    SELECT year, Region, Region, CAST(1 AS DOUBLE), 0 FROM sizes
    UNION ALL
    SELECT w.year, w.code, coalesce(p.v, w.cur), w.share * coalesce(p.part, 1), w.i + 1
    FROM walk w
    JOIN turns t ON t.i = w.i + 1 AND t.ahead = (w.year <= 2020)
    LEFT JOIN parts p ON p.date = t.date AND p.ahead = t.ahead AND p.k = w.cur
         AND CASE WHEN t.ahead THEN t.date > make_date(w.year, 1, 1) ELSE t.date <= make_date(w.year, 1, 1) END
),
shares AS (
    SELECT w.year, code, cur, sum(share) AS share FROM walk w
    WHERE i = (SELECT coalesce(max(t.i), 0) FROM turns t WHERE t.ahead = (w.year <= 2020))
    GROUP BY w.year, code, cur
)
SELECT k.year, s.cur AS munid, k.age, coalesce(sum(s.share * k.value), 0) AS population
FROM pop_kept k JOIN shares s ON s.year = k.year AND s.code = k.Region
GROUP BY ALL
