WITH RECURSIVE {{income}},
{{cpi}}
SELECT i.year, i.munid, i.income, c.cpi,
       i.income * (SELECT max(cpi) FROM cpi WHERE year = 2015) / nullif(c.cpi, 0) AS real_income
FROM income i LEFT JOIN cpi c ON c.year = i.year
