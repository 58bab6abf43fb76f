WITH RECURSIVE {{population}}
SELECT year, munid, age, population FROM panel
