-- uses: inhabitants
SELECT observations.*, inhabitants.year AS population_year, population
FROM observations ASOF LEFT JOIN inhabitants ON observations.year >= inhabitants.year
