SELECT series_id, 'uncatalogued' AS problem, count(*) AS n_rows, count(*) FILTER (isfinite(value)) AS n_values
FROM observations ANTI JOIN series_catalog USING (series_id)
WHERE series_id IS NOT NULL
GROUP BY series_id
UNION ALL
SELECT series_id, 'no_values', count(observations.series_id), 0
FROM series_catalog LEFT JOIN observations USING (series_id)
WHERE replaced_by IS NULL
GROUP BY series_id
HAVING count(*) FILTER (isfinite(value)) = 0
