cpi AS (
    SELECT CASE WHEN regexp_matches(Tid, '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(Tid) AS INTEGER) END AS year,
           max(CASE WHEN regexp_matches(value, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                    THEN CAST(trim(value) AS DOUBLE) END) AS cpi
    FROM macro_cells WHERE table_id = '08184' GROUP BY 1
)
