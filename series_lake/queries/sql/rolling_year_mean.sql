-- uses: points
SELECT p.series_id, p.year, p.quarter, p.value, count(*)::INT AS n_points, avg(q.value) AS rolling_mean
FROM points AS p JOIN points AS q ON q.series_id = p.series_id AND q.tick BETWEEN p.tick - 3 AND p.tick
GROUP BY ALL
