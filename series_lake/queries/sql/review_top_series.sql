SELECT row_number() OVER (ORDER BY count(year) DESC, series_id)::INT AS position, series_id,
       min(year) AS min_year, max(year) AS max_year, count(year) AS n_obs,
       avg(value) FILTER (NOT isnan(value)) AS mean_value
FROM observations
WHERE series_id IS NOT NULL
GROUP BY series_id
QUALIFY position <= 10
