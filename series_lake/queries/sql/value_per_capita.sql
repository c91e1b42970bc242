-- uses: inhabitants
SELECT series_id, year, sum(value) FILTER (isfinite(value)) AS year_sum, population,
       CASE WHEN population > 0 THEN year_sum * 1000000 / population END AS per_million
FROM observations LEFT JOIN inhabitants USING (year)
WHERE series_id IS NOT NULL AND year IS NOT NULL
GROUP BY series_id, year, population
