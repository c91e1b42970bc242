-- uses: points
SELECT p.series_id, floor((p.tick + 1) / 4)::INT AS from_year, p.quarter % 4 + 1 AS from_quarter,
       floor((q.tick - 1) / 4)::INT AS to_year, (q.quarter + 2) % 4 + 1 AS to_quarter,
       q.tick - p.tick - 1 AS n_missing
FROM points AS p ASOF JOIN points AS q ON q.series_id = p.series_id AND p.tick < q.tick
WHERE n_missing > 0
