SELECT year, max(population) AS population
FROM yearly_population
WHERE year IS NOT NULL AND population IS NOT NULL
GROUP BY year
