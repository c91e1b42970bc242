-- uses: figures
SELECT feed, year, ingest_date, lag(ingest_date) OVER by_date AS previous_date,
       lag(max(population)) OVER by_date AS old_population, max(population) AS new_population
FROM figures
WHERE year IS NOT NULL AND population IS NOT NULL
GROUP BY feed, year, ingest_date
WINDOW by_date AS (PARTITION BY feed, year ORDER BY ingest_date)
QUALIFY old_population <> new_population
