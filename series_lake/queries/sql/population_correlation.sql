-- uses: measured, inhabitants
SELECT series_id, count(*) AS n_years,
       CASE WHEN min(level) < max(level) AND min(population) < max(population)
            THEN corr(level, population) END AS correlation
FROM (SELECT series_id, year, avg(value) AS level FROM measured GROUP BY series_id, year)
JOIN inhabitants USING (year)
GROUP BY series_id
HAVING n_years >= 3
