WITH items AS (
    SELECT code,
           list_transform(string_split(description, ', '), lambda x: {
               'tag': CASE WHEN position('|' IN x) > 0 THEN split_part(x, '|', 1) END,
               'value': CASE WHEN position('|' IN x) > 0 THEN substr(x, position('|' IN x) + 1) ELSE x END
           }) AS it
    FROM grid_areas
)
SELECT code,
       list_filter(it, lambda e: e.tag IS NULL)[-1].value AS countryarea,
       list_filter(it, lambda e: e.tag = 'BZN')[-1].value AS BZN,
       list_filter(it, lambda e: e.tag = 'BZA')[-1].value AS BZA,
       list_filter(it, lambda e: e.tag = 'CTA')[-1].value AS CTA,
       list_filter(it, lambda e: e.tag = 'MBA')[-1].value AS MBA,
       list_filter(it, lambda e: e.tag = 'IBA')[-1].value AS IBA,
       list_filter(it, lambda e: e.tag = 'IPA')[-1].value AS IPA,
       list_filter(it, lambda e: e.tag = 'LFA')[-1].value AS LFA,
       list_filter(it, lambda e: e.tag = 'LFB')[-1].value AS LFB,
       list_filter(it, lambda e: e.tag = 'REG')[-1].value AS REG,
       list_filter(it, lambda e: e.tag = 'SCA')[-1].value AS SCA,
       list_filter(it, lambda e: e.tag = 'SNA')[-1].value AS SNA
FROM items
