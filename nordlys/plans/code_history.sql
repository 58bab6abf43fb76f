WITH {{crosswalk}}
SELECT ord, munid_from, munid_to, date, oldName, newName FROM log
ORDER BY date NULLS LAST, ord
