WITH {{gdp_population}}
SELECT time, gdp / nullif(population, 0) AS gdp_pc, gdp_mainland / nullif(population, 0) AS gdp_mainland_pc
FROM gdp_population
