-- uses: measured
SELECT series_id, year, measure, sum(value) AS year_sum,
       rank() OVER (PARTITION BY measure, year ORDER BY sum(value) DESC) AS position,
       count(*) OVER (PARTITION BY measure, year) AS n_peers
FROM measured JOIN series_catalog USING (series_id)
WHERE measure IS NOT NULL
GROUP BY series_id, year, measure
