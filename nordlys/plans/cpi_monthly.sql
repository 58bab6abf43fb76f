SELECT TRY_CAST(TRY_STRPTIME(Tid || '-' || lpad(Maaned, 2, '0') || '-01', '%Y-%m-%d') AS DATE) AS date,
       CASE WHEN regexp_matches(value, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
            THEN CAST(trim(value) AS DOUBLE) END AS cpi
FROM macro_cells WHERE table_id = '08981'
ORDER BY date NULLS LAST
