-- uses: points
SELECT p.series_id, p.year, p.quarter, p.value,
       100 * (p.value - q.value) / nullif(abs(q.value), 0) AS qoq_pct,
       100 * (p.value - y.value) / nullif(abs(y.value), 0) AS yoy_pct
FROM points AS p
LEFT JOIN points AS q ON q.series_id = p.series_id AND q.tick = p.tick - 1
LEFT JOIN points AS y ON y.series_id = p.series_id AND y.tick = p.tick - 4
