WITH zones AS (
    SELECT code AS in_domain,
           list_filter(list_transform(string_split(description, ', '), lambda x: {
               'tag': CASE WHEN position('|' IN x) > 0 THEN split_part(x, '|', 1) END,
               'value': substr(x, position('|' IN x) + 1)}), lambda e: e.tag = 'BZN')[-1].value AS bzn
    FROM grid_areas
),
pairs(document_type, process_type) AS (
    VALUES ('A75', 'A16'), ('A68', 'A33'), ('A71', 'A33'), ('A65', 'A01'), ('A65', 'A16')
),
years AS (SELECT CAST(unnest(generate_series(2015, 2024)) AS INTEGER) AS year)
SELECT z.bzn, z.in_domain, y.year, p.document_type, p.process_type,
       make_timestamp(y.year, 1, 1, 0, 0, 0) AS period_start,
       make_timestamp(y.year + 1, 1, 1, 0, 0, 0) AS period_end,
       strftime(make_timestamp(y.year, 1, 1, 0, 0, 0), '%Y%m%d%H%M') AS period_start_text,
       strftime(make_timestamp(y.year + 1, 1, 1, 0, 0, 0), '%Y%m%d%H%M') AS period_end_text
FROM zones z, years y, pairs p
WHERE z.bzn IS NOT NULL
