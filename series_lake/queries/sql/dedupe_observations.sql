SELECT series_id, year, period, avg(value) FILTER (isfinite(value)) AS value, count(*) AS n_rows,
       count(DISTINCT value) FILTER (isfinite(value)) > 1 AS conflict
FROM observations
WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
GROUP BY series_id, year, period
