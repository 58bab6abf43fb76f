WITH RECURSIVE {{income}}
SELECT year, munid, nhouseholds, income FROM income
