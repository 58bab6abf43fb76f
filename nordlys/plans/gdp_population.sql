WITH {{gdp_population}}
SELECT time, gdp, gdp_mainland, population FROM gdp_population
