-- uses: points
WITH holes AS (
    SELECT p.series_id, p.tick, p.quarter, p.value, (q.value - p.value) / (q.tick - p.tick) AS slope,
           unnest(range(1, q.tick - p.tick)) AS step
    FROM points AS p ASOF JOIN points AS q ON q.series_id = p.series_id AND p.tick < q.tick
    WHERE q.tick - p.tick <= 5
)
SELECT series_id, year, quarter, value, false AS filled FROM points
UNION ALL
SELECT series_id, floor((tick + step) / 4)::INT, ((quarter + step - 1) % 4 + 1)::INT, value + slope * step, true
FROM holes
