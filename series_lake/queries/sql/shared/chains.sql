-- A chain that ends visits no id twice, so the walk stops where one recurs.
WITH RECURSIVE walk AS (
    SELECT series_id, series_id AS current_id, 0 AS hops, [series_id] AS seen FROM series_catalog
    UNION ALL
    SELECT walk.series_id, entry.replaced_by, hops + 1, list_append(seen, entry.replaced_by)
    FROM walk JOIN series_catalog AS entry ON entry.series_id = walk.current_id
    WHERE NOT list_contains(seen, entry.replaced_by)
)
SELECT walk.series_id, if(entry.series_id IS NULL, 'unknown', 'current') AS outcome, current_id, hops
FROM walk LEFT JOIN series_catalog AS entry ON entry.series_id = walk.current_id
WHERE entry.replaced_by IS NULL
