log_raw AS (
    SELECT ord, lpad(oldCode, 4, '0') AS munid_from, lpad(newCode, 4, '0') AS munid_to,
           TRY_CAST(changeOccurred AS DATE) AS date, oldName, newName
    FROM code_changes
),
dropped(munid_from, munid_to) AS (
    VALUES ('0114', '0128'), ('0412', '0403'), ('0720', '0704'), ('1850', '1806'),
           ('5012', '5056'), ('5012', '5055'), ('1534', '1507'), ('1507', '1580')
),
log AS (
    SELECT * FROM log_raw l
    WHERE NOT EXISTS (SELECT 1 FROM dropped d
                      WHERE d.munid_from = l.munid_from AND d.munid_to = l.munid_to)
    UNION ALL
    SELECT (SELECT coalesce(max(ord), -1) FROM log_raw) + 1, '1534', '1580',
           DATE '2024-01-01', NULL, NULL
),
fwd AS (
    SELECT date, munid_from AS k, arg_max(munid_to, ord) AS v
    FROM log WHERE date <= DATE '2020-01-01' GROUP BY date, munid_from
),
back AS (
    SELECT date, munid_to AS k, arg_max(munid_from, ord) AS v
    FROM log WHERE date > DATE '2020-01-01' GROUP BY date, munid_to
),
codes AS (
    SELECT Region AS code FROM region_cells WHERE length(Region) = 4
    UNION SELECT munid_from FROM log
    UNION SELECT munid_to FROM log
),
fdates AS (SELECT date, row_number() OVER (ORDER BY date) AS i FROM (SELECT DISTINCT date FROM fwd)),
fsteps(code, cur, i) AS (
    SELECT code, code, 0 FROM codes
    UNION ALL
    SELECT s.code, coalesce(e.v, s.cur), s.i + 1
    FROM fsteps s JOIN fdates d ON d.i = s.i + 1
    LEFT JOIN fwd e ON e.date = d.date AND e.k = s.cur
),
forward AS (
    SELECT code, cur AS code_forward FROM fsteps
    WHERE i = (SELECT coalesce(max(i), 0) FROM fdates)
),
bdates AS (SELECT date, row_number() OVER (ORDER BY date DESC) AS i FROM (SELECT DISTINCT date FROM back)),
bsteps(code, cur, i) AS (
    SELECT code, code_forward, 0 FROM forward
    UNION ALL
    SELECT s.code, coalesce(e.v, s.cur), s.i + 1
    FROM bsteps s JOIN bdates d ON d.i = s.i + 1
    LEFT JOIN back e ON e.date = d.date AND e.k = s.cur
),
crosswalk AS (
    SELECT f.code, f.code_forward, b.cur AS code_anchor
    FROM forward f JOIN bsteps b ON b.code = f.code
    WHERE b.i = (SELECT coalesce(max(i), 0) FROM bdates)
)
